"""Predict one answer from the wave and a respondent's other answers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import with_column_evaluated_once, typed_literal
from surveywaves.models.learning import (
    HELD_OUT,
    is_held_out,
    get_ridge_params,
    filter_training_rows,
    with_probability,
)
from surveywaves.names import CELLS, RECEIVED_AT, RESPONSE_ID, WAVE
from surveywaves.operators.survey import Survey
from surveywaves.operators.versions import get_latest_records, deduplicate_hot_keys
from surveywaves.session import repartition_by_row_count, materialize

NUM_FEATURES = 2**15
REGULARIZATION_STRENGTH = 40.0


def _featurize_responses(
    survey: Survey, questions: Sequence[str], label: Column
) -> tuple[DataFrame, int]:
    """Return the current responses with `label` and one-hot `features`, and the number of training rows.

    Feature hashing maps the wave and each answer, including missing ones, to a fixed-size vector. The model's
    size is therefore independent of answer cardinality, and unseen answers need no special handling.
    """

    def hash_answer(column_no: Column, question_index: Column) -> Column:
        return F.hash(question_index, F.coalesce(F.get(CELLS, column_no), F.lit("")))

    terms = F.array_append(
        F.transform(survey.column_nos(questions), hash_answer), F.hash(WAVE)
    )
    versions = survey.declared.select(
        RESPONSE_ID, RECEIVED_AT, label.alias("label"), terms.alias("terms")
    )
    repartitioned = repartition_by_row_count(
        deduplicate_hot_keys(versions, [RESPONSE_ID], [RECEIVED_AT]), RESPONSE_ID
    )
    latest = get_latest_records(repartitioned, [RESPONSE_ID], [RECEIVED_AT])
    hasher = HashingTF(inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES)
    featurized = hasher.transform(latest).select(
        RESPONSE_ID, is_held_out(F.col(RESPONSE_ID)), "label", "features"
    )
    responses = materialize(featurized)
    return responses, filter_training_rows(responses, "label").count()


def predict_flag(survey: Survey, questions: Sequence[str], flag: Column) -> DataFrame:
    """Return each current response's actual `label` (the boolean `flag`) and the `probability` that it is true."""
    responses, training_count = _featurize_responses(survey, questions, flag)
    scored = with_probability(
        responses, "label", training_count, REGULARIZATION_STRENGTH
    )
    return scored.select(RESPONSE_ID, HELD_OUT, "label", "probability")


def predict_band(
    survey: Survey, questions: Sequence[str], value: Column, band_values: Sequence[int]
) -> DataFrame:
    """Return each current response's actual `label` (the banded `value`) and a `prediction` from `band_values`.

    Linear regression on the log of the label estimates the median, which is rounded to the nearest band on
    a log scale. Falls back to the middle band when there are no training rows.
    """
    responses, training_count = _featurize_responses(survey, questions, value)
    sorted_bands = sorted(set(band_values))
    band_index = F.lit(len(sorted_bands) // 2)
    if training_count:
        estimator = LinearRegression(
            solver="l-bfgs", **get_ridge_params(REGULARIZATION_STRENGTH, training_count)
        )
        model = estimator.fit(
            filter_training_rows(responses, "label").select(
                "features", F.log("label").alias("label")
            )
        )
        responses = with_column_evaluated_once(
            model.transform(responses), "prediction", F.col("prediction")
        )
        thresholds = typed_literal(
            [math.log(lower * upper) / 2 for lower, upper in pairwise(sorted_bands)],
            "array<double>",
        )
        band_index = F.size(
            F.filter(thresholds, lambda threshold: threshold < F.col("prediction"))
        )
    prediction = F.get(typed_literal(sorted_bands, "array<int>"), band_index).alias(
        "prediction"
    )
    return responses.select(RESPONSE_ID, HELD_OUT, "label", prediction)
