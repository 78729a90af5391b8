"""Clean Silver for accurate counts: drop superseded versions, deduplicate submissions and standardise spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.names import ANSWER, QUESTION, RESPONSE_ID, WAVE
from surveywaves.operators.quality import (
    hash_answer_array,
    build_answer_array,
    find_spelling_variants,
)
from surveywaves.operators.survey import Survey
from surveywaves.operators.versions import get_latest_records
from surveywaves.session import new_scratch_path
from surveywaves.sources.storage import write_table


def build_cleaned_silver(
    survey: Survey,
    questions: Sequence[str],
    compared: Sequence[str],
    labelled: Sequence[str],
) -> DataFrame:
    """Deduplicate current responses, keeping the lowest id, and return their `questions` and wave.

    Duplicates have the same wave and the same answers to all `compared` questions. Answers to the `labelled`
    questions are standardised to the most frequent spelling across all records.
    """
    answers = [survey.answer(question).alias(question) for question in questions]
    current = survey.current_values(
        hash_answer_array(build_answer_array(survey, compared)).alias("_form"), *answers
    )
    df = get_latest_records(
        current.withColumn("_earliness", F.bitwise_not(RESPONSE_ID)),
        [WAVE, "_form"],
        ["_earliness"],
    )

    questions_to_standardise = [
        question for question in questions if question in labelled
    ]
    variants = find_spelling_variants(survey, questions_to_standardise).filter(
        F.col(ANSWER) != F.col("standard")
    )
    # A stored table has a known size, so Spark can broadcast a small variant lookup and avoid shuffling the responses.
    variants = write_table(
        variants, new_scratch_path(df.sparkSession, "spellings")
    ).rows
    for question in questions_to_standardise:
        lookup = variants.filter(F.col(QUESTION) == question).select(
            F.col(ANSWER).alias(question), "standard"
        )
        df = df.join(lookup, question, "left").withColumn(
            question, F.coalesce("standard", column(question))
        )
        df = df.drop("standard")
    return df.select(*map(column, questions), WAVE)
