"""Align the waves of `responses` and check Silver data quality. Duplicates and superseded versions are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.functions.columns import column
from surveywaves.labour import questions as q
from surveywaves.labour.analyses import label_check
from surveywaves.labour.marts import with_salary
from surveywaves.names import QUESTION, RESPONSE_ID, WAVE
from surveywaves.operators import quality
from surveywaves.operators.drift import (
    compute_answer_drift,
    match_successors_by_answers,
)
from surveywaves.plans.common import normalize_column_names
from surveywaves.sources.tables import read_bands, read_survey


def stack_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all waves in long format, with one row per record and answered Silver question."""
    survey = read_survey(spark, data_dir)
    return survey.answers(survey.layout.questions, keep=[RESPONSE_ID])


def manual_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record's answer for each alias, or null if the alias has no header in that wave."""
    survey = read_survey(spark, data_dir)
    answers_df = survey.answers(
        survey.layout.aliases, keep=[RESPONSE_ID], with_nulls=True
    )
    return answers_df.withColumnRenamed(QUESTION, "alias_name")


def band_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every record's monthly salary from its band."""
    silver_df = read_survey(spark, data_dir, with_aliases=False).silver(
        [q.SALARY_BAND], keep=[RESPONSE_ID]
    )
    salaries_df = with_salary(silver_df, read_bands(spark, data_dir))
    return normalize_column_names(
        salaries_df.select(RESPONSE_ID, WAVE, column(q.SALARY_BAND), q.SALARY)
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw column to its Silver column, or report why it is dropped and how many answers are lost."""
    return quality.build_lineage(read_survey(spark, data_dir))


def waves_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which waves contain answers to each Silver question."""
    survey = read_survey(spark, data_dir)
    return quality.compute_wave_coverage(survey, survey.layout.questions)


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every answer label occurs in every wave, since matched columns are not comparable if labels change."""
    return label_check(read_survey(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split the counts for Gold grouping columns and job titles."""
    return quality.find_spelling_variants(
        read_survey(spark, data_dir), q.CATEGORICAL_QUESTIONS
    )


def unusable_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the salary band and flag values that Gold cannot parse."""
    survey = read_survey(spark, data_dir, with_aliases=False)
    return quality.count_invalid_answers(
        survey,
        q.SALARY_BAND,
        read_bands(spark, data_dir),
        [q.USES_LLM, *q.TECHNOLOGIES],
    )


def question_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the answers to every Silver question in every wave."""
    survey = read_survey(spark, data_dir)
    return quality.profile_questions(survey, survey.layout.questions)


def approx_distinct_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to distinguish identifiers and free text from closed-ended questions."""
    return quality.estimate_distinct_counts(
        read_survey(spark, data_dir, with_aliases=False)
    )


def incomplete_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the questions excluded from Silver because they are missing from some waves."""
    return quality.tabulate_incomplete_questions(
        read_survey(spark, data_dir, with_aliases=False)
    )


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure wave-over-wave drift in each question's answer distribution. High drift may indicate a wrong match."""
    survey = read_survey(spark, data_dir)
    return compute_answer_drift(survey, survey.layout.without(q.TOKEN, q.COMMENT))


def alias_by_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by matching dropped and added questions with similar answer distributions."""
    return match_successors_by_answers(read_survey(spark, data_dir, with_aliases=False))


def repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records that inflate Silver counts, ignoring token and duration in the comparison."""
    survey = read_survey(spark, data_dir)
    return quality.find_duplicate_responses(
        survey, survey.layout.without(q.TOKEN, q.DURATION)
    )
