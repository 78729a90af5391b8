"""The eight reports. Each reads one Gold table and numbers its rows in a deterministic order, with nulls last."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.labour import marts
from surveywaves.labour import questions as q
from surveywaves.names import WAVE
from surveywaves.operators.counts import answered, with_share
from surveywaves.operators.ordering import (
    ascending,
    descending,
    order_by_labels,
    with_row_number,
    top_k,
)

_REPORT_COLUMN_NAMES = {
    q.ROLE: "cargo",
    "mediana": "salario_mediano",
    "n": "respondentes",
}


def llm_trend(llm_adoption: DataFrame) -> DataFrame:
    return with_row_number(llm_adoption, [ascending(WAVE)])


def gender_share(gender_by_level: DataFrame) -> DataFrame:
    """Compute each gender's percentage share per level, ordered by seniority. The denominator includes null genders."""
    shares_df = with_share(answered(gender_by_level, q.LEVEL), "n", [q.LEVEL])
    return with_row_number(
        shares_df,
        [order_by_labels(q.LEVEL, q.LEVELS), ascending(q.GENDER), ascending(q.LEVEL)],
    )


def top_roles(salary_by_role: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` roles by median salary. Banded medians often tie, so role name is the tiebreaker."""
    roles_df = answered(salary_by_role, q.ROLE).withColumnsRenamed(_REPORT_COLUMN_NAMES)
    return top_k(roles_df, [descending("salario_mediano"), ascending("cargo")], k)


def salary_trend(salary_by_level: DataFrame) -> DataFrame:
    """Return the median salary per wave for the three main seniority levels."""
    main_levels_df = (
        salary_by_level.filter(F.col(q.LEVEL).isin(*q.MAIN_LEVELS))
        .drop("media")
        .withColumnsRenamed(_REPORT_COLUMN_NAMES)
    )
    return with_row_number(
        main_levels_df, [order_by_labels(q.LEVEL, q.MAIN_LEVELS), ascending(WAVE)]
    )


def education_pay(salary_by_education: DataFrame) -> DataFrame:
    return with_row_number(
        salary_by_education, [descending("mediana"), ascending(q.EDUCATION)]
    )


def respondents_per_region(region_by_level: DataFrame) -> DataFrame:
    """Sum respondent counts across all levels for each non-null region."""
    non_null_df = answered(region_by_level, q.REGION)
    return non_null_df.groupBy(column(q.REGION).alias("regiao")).agg(
        F.sum("n").alias("total")
    )


def region_totals(region_by_level: DataFrame) -> DataFrame:
    return with_row_number(
        respondents_per_region(region_by_level),
        [descending("total"), ascending("regiao")],
    )


def work_model(work_models: DataFrame) -> DataFrame:
    return with_row_number(work_models, [ascending(WAVE), ascending(q.WORK_MODEL)])


def tech_ranking(tech_adoption: DataFrame) -> DataFrame:
    return with_row_number(
        tech_adoption, [descending("pct_adocao"), ascending("tecnologia")]
    )


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, source Gold table, and key, count and primary metric columns."""

    build: Callable[[DataFrame], DataFrame]
    mart: marts.Mart
    keys: tuple[str, ...]
    count: str
    figure: str | None = None

    @property
    def name(self) -> str:
        return f"report_{self.build.__name__}"


REPORTS = (
    Report(llm_trend, marts.LLM_ADOPTION, (WAVE,), "respondentes_bloco", "pct_adocao"),
    Report(gender_share, marts.GENDER_BY_LEVEL, (q.LEVEL, q.GENDER), "n", "percentual"),
    Report(
        top_roles, marts.SALARY_BY_ROLE, ("cargo",), "respondentes", "salario_mediano"
    ),
    Report(
        salary_trend,
        marts.SALARY_BY_LEVEL,
        (WAVE, q.LEVEL),
        "respondentes",
        "salario_mediano",
    ),
    Report(education_pay, marts.SALARY_BY_EDUCATION, (q.EDUCATION,), "n", "mediana"),
    Report(region_totals, marts.REGION_BY_LEVEL, ("regiao",), "total"),
    Report(work_model, marts.WORK_MODEL, (WAVE, q.WORK_MODEL), "n"),
    Report(
        tech_ranking,
        marts.TECH_ADOPTION,
        ("tecnologia",),
        "respondentes_bloco",
        "pct_adocao",
    ),
)
