"""Analyses of pay, adoption and fieldwork over `responses`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.functions.numbers import as_number, band_value
from surveywaves.labour import analyses, marts
from surveywaves.labour import questions as q
from surveywaves.names import INVITE_ID, RESPONSE_ID, SUBMITTED_AT, WAVE
from surveywaves.operators import crosstabs, fieldwork
from surveywaves.operators.adoption import compute_option_trend
from surveywaves.operators.associations import compute_associations
from surveywaves.operators.bands import (
    compute_band_cube,
    compute_median_interval,
    with_percentile_rank,
)
from surveywaves.operators.counts import answered
from surveywaves.plans.common import compute_mart, read_mart, salaries
from surveywaves.sources.tables import read_bands, read_survey


def gender_share_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each gender per wave. Null genders are included in the denominator."""
    return analyses.gender_shares(
        read_survey(spark, data_dir, with_aliases=False).silver([q.GENDER])
    )


def salary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wave-over-wave growth in median salary for each level."""
    survey = read_survey(spark, data_dir, with_aliases=False)
    medians_df = compute_mart(
        survey, marts.SALARY_BY_LEVEL, read_bands(spark, data_dir)
    )
    return analyses.median_growth(medians_df, survey.layout.labels)


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share of respondents."""
    return analyses.region_shares(read_mart(spark, data_dir, marts.REGION_BY_LEVEL))


def region_seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of seniority levels in each region."""
    return analyses.seniority_mix(read_mart(spark, data_dir, marts.REGION_BY_LEVEL))


def role_frequency_vs_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each role's rank by respondent count with its rank by salary."""
    return analyses.role_ranks(
        read_mart(spark, data_dir, marts.SALARY_BY_ROLE, with_bands=True)
    )


def work_model_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the shares of remote, hybrid and office work between waves."""
    survey = read_survey(spark, data_dir)
    return analyses.work_model_change(
        compute_mart(survey, marts.WORK_MODEL), survey.layout.labels
    )


def education_pay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between education and salary in each wave."""
    return analyses.education_correlation(salaries(spark, data_dir, q.EDUCATION))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's pay per wave and level, overall and within the same roles."""
    return analyses.pay_gap(salaries(spark, data_dir, q.LEVEL, q.GENDER, q.ROLE))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of salary metrics by wave, level, role, region and gender, with all subtotals."""
    questions = [q.LEVEL, q.ROLE, q.REGION, q.GENDER]
    cube_df = compute_band_cube(
        salaries(spark, data_dir, *questions), [WAVE, *questions], q.SALARY
    )
    renames = {
        q.ROLE: "cargo",
        q.REGION: "regiao",
        "row_count": "n",
        "value_count": "salary_count",
    }
    return cube_df.filter(F.col("row_count") >= q.MIN_GROUP_SIZE).withColumnsRenamed(
        renames
    )


def salary_peer_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current response's salary percentile rank within its wave, role and level."""
    responses_df = answered(
        salaries(spark, data_dir, q.ROLE, q.LEVEL, current=True), q.ROLE, q.LEVEL
    )
    ranked_df = with_percentile_rank(responses_df, [WAVE, q.ROLE, q.LEVEL], q.SALARY)
    return ranked_df.select(
        RESPONSE_ID, q.SALARY, "peer_count", "peer_median", "standing"
    )


def median_salary_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the median salary of current responses per wave and level.

    The interval helps distinguish real changes from sampling noise.
    """
    responses_df = answered(salaries(spark, data_dir, q.LEVEL, current=True), q.LEVEL)
    return compute_median_interval(responses_df, [WAVE, q.LEVEL], q.SALARY).filter(
        F.col("n") >= q.MIN_GROUP_SIZE
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of salary, age, weekly hours and response duration per wave and level."""
    numeric_questions = [q.AGE, q.WEEKLY_HOURS, q.DURATION]
    measures = {
        q.SALARY: F.col(q.SALARY),
        **{question: as_number(column(question)) for question in numeric_questions},
    }
    return crosstabs.compute_quartiles(
        salaries(spark, data_dir, q.LEVEL, *numeric_questions),
        [WAVE, q.LEVEL],
        measures,
    )


def option_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption trend of every binary option across waves."""
    return compute_option_trend(read_survey(spark, data_dir))


def option_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries of respondents who did and did not select each option, within each level."""
    survey = read_survey(spark, data_dir)
    salary = band_value(survey.answer(q.SALARY_BAND), read_bands(spark, data_dir))
    return crosstabs.compute_option_contrast(survey, q.LEVEL, salary)


def banner_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every closed-ended question by level, gender and region in each wave."""
    return crosstabs.build_banner_tables(
        read_survey(spark, data_dir), [q.LEVEL, q.GENDER, q.REGION]
    )


def question_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise associations between closed-ended questions to find relationships not covered by Gold."""
    return compute_associations(
        read_survey(spark, data_dir), min_responses=q.MIN_GROUP_SIZE
    )


def multi_select_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the programming languages that respondents list, and check them against the per-language flags."""
    return crosstabs.count_listed_options(
        read_survey(spark, data_dir, with_aliases=False), q.LANGUAGES
    )


def panel_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count level transitions of returning respondents and panel attrition, by gender."""
    return fieldwork.count_panel_transitions(
        read_survey(spark, data_dir, with_aliases=False), q.LEVEL, q.GENDER
    )


def break_off_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count survey break-offs per question to explain lower answer counts on later questions."""
    return fieldwork.count_break_offs(read_survey(spark, data_dir, with_aliases=False))


def submission_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more current responses submitted within a minute of each other via one invite link."""
    survey = read_survey(spark, data_dir, with_aliases=False)
    return fieldwork.detect_bursts(survey.current([], keep=[INVITE_ID, SUBMITTED_AT]))
