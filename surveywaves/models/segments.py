"""Group respondents by the options they tick."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.names import RESPONSE_ID, WAVE
from surveywaves.operators.adoption import find_flag_questions, encode_selected_options
from surveywaves.operators.survey import Survey
from surveywaves.session import materialize

MIN_PARTITIONS = 8
RESPONSES_PER_PARTITION = 200_000


def segment_respondents(
    survey: Survey, segment_count: int = 5, seed: int = 1
) -> DataFrame:
    """Give each current response that ticks any option the number it `ticked` and its k-means `segment`.

    Waves are pooled, so a segment means the same in all of them. The responses' partitions and order
    follow from the data alone, which makes the seeded start, and so the grouping, the same on any cluster.
    """
    partitions = MIN_PARTITIONS + survey.records.count() // RESPONSES_PER_PARTITION
    ticked = F.length(F.replace("ticks", F.lit("0")))
    profiles = (
        encode_selected_options(survey, find_flag_questions(survey))
        .withColumn("ticked", ticked)
        .filter(F.col("ticked") > 0)
    )
    ordered = profiles.repartition(partitions, RESPONSE_ID).sortWithinPartitions(
        RESPONSE_ID
    )
    responses = materialize(
        ordered.withColumn(
            "features", array_to_vector(F.split("ticks", "").cast("array<int>"))
        )
    )
    if responses.isEmpty():
        return responses.select(RESPONSE_ID, WAVE, "ticked", F.lit(0).alias("segment"))
    model = KMeans(
        k=segment_count, seed=seed, predictionCol="segment", maxIter=100, tol=0.005
    ).fit(responses)
    return model.transform(responses).select(RESPONSE_ID, WAVE, "ticked", "segment")
