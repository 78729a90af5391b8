"""Weighting and modelling queries. Queries over `responses` use only the latest version of each response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.numbers import as_flag, band_value
from surveywaves.labour import questions as q
from surveywaves.labour.marts import with_salary
from surveywaves.models.alias_matching import score_reviews
from surveywaves.models.answer_models import predict_band, predict_flag
from surveywaves.models.autocoding import autocode
from surveywaves.models.band_curve import fit_log_normal
from surveywaves.models.label_effects import fit_ridge_effects
from surveywaves.models.option_sets import find_frequent_itemsets
from surveywaves.models.raking import rake
from surveywaves.models.segments import segment_respondents
from surveywaves.models.themes import compute_theme_shares
from surveywaves.names import WAVE
from surveywaves.operators.bands import compute_weighted_band_stats
from surveywaves.operators.counts import answered
from surveywaves.plans.common import salaries
from surveywaves.sources.tables import (
    read_archive,
    read_bands,
    read_survey,
    read_table,
    read_targets,
)

SALARY_FACTORS = (q.LEVEL, q.GENDER, q.REGION, q.EDUCATION, q.ROLE, q.WORK_MODEL)
SALARY_PENALTY = 0.001


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each wave's responses to the population shares in `weight_targets`."""
    return rake(read_survey(spark, data_dir), read_targets(spark, data_dir))


def weighted_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary statistics per wave and level, using raking weights to control for sample composition."""
    weighted_df = rake(
        read_survey(spark, data_dir),
        read_targets(spark, data_dir),
        keep=[q.LEVEL, q.SALARY_BAND],
    )
    responses_df = with_salary(
        answered(weighted_df, q.LEVEL), read_bands(spark, data_dir)
    )
    return compute_weighted_band_stats(
        responses_df, [WAVE, q.LEVEL], q.SALARY, "weight"
    )


def salary_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal salary distribution to the bands of each wave and level."""
    responses_df = answered(
        read_survey(spark, data_dir, with_aliases=False).current(
            [q.LEVEL, q.SALARY_BAND]
        ),
        q.LEVEL,
    )
    return fit_log_normal(
        responses_df,
        [WAVE, q.LEVEL],
        q.SALARY_BAND,
        read_bands(spark, data_dir),
        q.MIN_GROUP_SIZE,
    )


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary multiplier for each wave, level, gender, region, education, role and work model."""
    responses_df = salaries(spark, data_dir, *SALARY_FACTORS, current=True)
    effects_df = fit_ridge_effects(
        responses_df,
        [WAVE, *SALARY_FACTORS],
        F.log(q.SALARY),
        q.MIN_GROUP_SIZE,
        SALARY_PENALTY,
    )
    return effects_df.withColumn("multiplier", F.exp("effect")).drop("effect")


def salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every respondent's salary band from their other answers to impute missing and invalid values."""
    survey = read_survey(spark, data_dir)
    bands = read_bands(spark, data_dir)
    salary = band_value(survey.answer(q.SALARY_BAND), bands)
    feature_questions = survey.layout.without(q.SALARY_BAND, q.TOKEN)
    predictions_df = predict_band(
        survey, feature_questions, salary, [band.value for band in bands]
    )
    return predictions_df.withColumnsRenamed(
        {"label": q.SALARY, "prediction": "predicted_salary"}
    )


def llm_adoption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each respondent uses LLMs, including those who were never asked.

    The modelling tasks question is excluded from the features to prevent target leakage.
    """
    survey = read_survey(spark, data_dir)
    feature_questions = survey.layout.without(q.USES_LLM, q.MODELLING_TASKS, q.TOKEN)
    return predict_flag(
        survey, feature_questions, as_flag(survey.answer(q.USES_LLM))
    ).withColumnRenamed("label", "uses_llm")


def role_autocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify free-text job titles into the questionnaire's roles, including for respondents who selected no role."""
    predictions_df = autocode(
        read_survey(spark, data_dir, with_aliases=False),
        q.JOB_TITLE,
        q.ROLE,
        q.MIN_GROUP_SIZE,
    )
    return predictions_df.withColumnsRenamed(
        {"text": "title_key", "label": "cargo", "prediction": "predicted_cargo"}
    )


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents into five segments by their selected options."""
    return segment_respondents(read_survey(spark, data_dir))


def frequent_option_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of options selected by at least 5% of respondents."""
    return find_frequent_itemsets(read_survey(spark, data_dir))


def comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from the free-text comments and track each theme's share across waves."""
    return compute_theme_shares(
        read_survey(spark, data_dir, with_aliases=False), q.COMMENT, "portuguese"
    )


def alias_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the column pairs in `alias_reviews` to prioritise likely matches among the pending reviews."""
    return score_reviews(
        read_archive(spark, data_dir), read_table(spark, data_dir, "alias_reviews")
    )
