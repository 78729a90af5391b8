"""Analyses of pay, regions and work models that extend the Gold aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, label_to_index
from surveywaves.labour import marts
from surveywaves.labour import questions as q
from surveywaves.labour.reports import respondents_per_region
from surveywaves.names import ANSWER, QUESTION, WAVE
from surveywaves.operators.bands import compute_rank_correlation
from surveywaves.operators.counts import answered, counts, with_share
from surveywaves.operators.ordering import with_dense_rank
from surveywaves.operators.quality import compute_label_coverage
from surveywaves.operators.survey import Survey
from surveywaves.operators.waves import with_growth, with_previous
from surveywaves.session import materialize


def gender_shares(silver_df: DataFrame) -> DataFrame:
    """Compute each gender's percentage share per wave. Null genders are included in the denominator."""
    return with_share(counts(silver_df, [WAVE, q.GENDER]), "n", [WAVE])


def label_check(survey: Survey) -> DataFrame:
    """List the waves in which each answer label occurs, excluding the token and free-text comment questions."""
    return compute_label_coverage(survey, survey.layout.without(q.TOKEN, q.COMMENT))


def median_growth(salary_by_level: DataFrame, waves: Sequence[str]) -> DataFrame:
    """Compute the wave-over-wave percentage change in median salary for each level."""
    medians_df = answered(salary_by_level, q.LEVEL).select(WAVE, q.LEVEL, "mediana")
    return with_growth(medians_df, "mediana", [q.LEVEL], waves)


def region_shares(region_by_level: DataFrame) -> DataFrame:
    """Compute each region's percentage share of respondents with a non-null region."""
    return with_share(respondents_per_region(region_by_level), "total", [])


def seniority_mix(region_by_level: DataFrame) -> DataFrame:
    """Compute each level's percentage share per region, excluding rows where either is null."""
    non_null_df = answered(region_by_level, q.REGION, q.LEVEL).withColumnRenamed(
        q.REGION, "regiao"
    )
    return with_share(non_null_df, "n", ["regiao"])


def role_ranks(salary_by_role: DataFrame) -> DataFrame:
    """Rank roles by respondent count and by median salary."""
    roles_df = materialize(
        answered(salary_by_role, q.ROLE).select(
            column(q.ROLE).alias("cargo"), "n", "mediana"
        )
    )
    return with_dense_rank(
        with_dense_rank(roles_df, "n", "frequency_rank"), "mediana", "pay_rank"
    )


def work_model_change(work_models: DataFrame, waves: Sequence[str]) -> DataFrame:
    """Compute each work model's share per wave and the percentage-point change in that published (rounded) share."""
    shares_df = with_previous(
        with_share(work_models, "n", [WAVE]), "percentual", [q.WORK_MODEL], waves
    )
    change_points = F.round(F.col("percentual") - F.col("previous_percentual"), 1)
    return shares_df.withColumn("change_points", change_points).drop(
        "previous_percentual"
    )


def education_correlation(salaries_df: DataFrame) -> DataFrame:
    """Compute the rank correlation between education and salary for each wave."""
    encoded_df = salaries_df.withColumn(
        "degree", label_to_index(column(q.EDUCATION), q.DEGREES)
    )
    return compute_rank_correlation(encoded_df, [WAVE], "degree", q.SALARY)


def pay_gap(salaries_df: DataFrame) -> DataFrame:
    """Compute the ratio of women's pay to men's, per wave and level.

    `raw_ratio` compares mean salaries. `same_role_ratio` controls for role: it compares women's actual pay
    with what they would earn at the men's mean for the same role, using only roles held by both genders.
    """
    is_woman = F.col(q.GENDER) == q.WOMEN
    salary = F.col(q.SALARY)
    role_totals_df = (
        answered(salaries_df, q.SALARY, q.LEVEL)
        .filter(F.col(q.GENDER).isin(q.WOMEN, q.MEN))
        .groupBy(WAVE, q.LEVEL, column(q.ROLE))
        .agg(
            F.count_if(is_woman).alias("women"),
            F.count_if(~is_woman).alias("men"),
            F.sum(F.when(is_woman, salary)).alias("women_pay"),
            F.sum(F.when(~is_woman, salary)).alias("men_pay"),
        )
    )
    is_shared_role = (
        column(q.ROLE).isNotNull() & (F.col("women") > 0) & (F.col("men") > 0)
    )
    actual_pay = F.sum(F.when(is_shared_role, F.col("women_pay")))
    counterfactual_pay = F.sum(
        F.when(is_shared_role, F.col("women") * F.try_divide("men_pay", "men"))
    )
    mean_salaries = [
        F.try_divide(F.sum(f"{gender}_pay"), F.sum(gender))
        for gender in ("women", "men")
    ]
    ratios_df = role_totals_df.groupBy(WAVE, q.LEVEL).agg(
        F.sum("women").alias("n_women"),
        F.sum("men").alias("n_men"),
        F.try_divide(*mean_salaries).alias("raw_ratio"),
        F.try_divide(actual_pay, counterfactual_pay).alias("same_role_ratio"),
    )
    return ratios_df.filter((F.col("n_women") > 0) & (F.col("n_men") > 0))


class Analysis(NamedTuple):
    """A published analysis. `build` takes the Gold table (or Silver if `mart` is None) and the ordered waves."""

    name: str
    keys: tuple[str, ...]
    mart: marts.Mart | None
    build: Callable[[DataFrame, Sequence[str]], DataFrame]


ANALYSES = (
    Analysis(
        "gender_share_by_wave",
        (WAVE, q.GENDER),
        None,
        lambda silver_df, _: gender_shares(silver_df),
    ),
    Analysis("salary_growth", (WAVE, q.LEVEL), marts.SALARY_BY_LEVEL, median_growth),
    Analysis(
        "region_share",
        ("regiao",),
        marts.REGION_BY_LEVEL,
        lambda gold_df, _: region_shares(gold_df),
    ),
    Analysis(
        "region_seniority_mix",
        ("regiao", q.LEVEL),
        marts.REGION_BY_LEVEL,
        lambda gold_df, _: seniority_mix(gold_df),
    ),
    Analysis(
        "role_frequency_vs_pay",
        ("cargo",),
        marts.SALARY_BY_ROLE,
        lambda gold_df, _: role_ranks(gold_df),
    ),
    Analysis(
        "work_model_shift", (WAVE, q.WORK_MODEL), marts.WORK_MODEL, work_model_change
    ),
    Analysis(
        "label_consistency",
        (QUESTION, ANSWER),
        None,
        lambda *args: label_check(Survey.from_silver(*args)),
    ),
)
