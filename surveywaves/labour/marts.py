"""Definitions of the eight Gold tables, each built by applying a generic operator to a few Silver columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.functions.numbers import band_value
from surveywaves.labour import questions as q
from surveywaves.names import WAVE
from surveywaves.operators.adoption import compute_adoption, compute_multi_adoption
from surveywaves.operators.bands import summarise_histogram
from surveywaves.operators.counts import answered, counts
from surveywaves.spec import Band

REQUIRED_QUESTIONS = (q.SALARY_BAND, q.LEVEL, q.GENDER)


def with_salary(silver: DataFrame, bands: Sequence[Band] = q.SALARY_BANDS) -> DataFrame:
    """Add the estimated salary column, which is null if the band label is missing or has no exact match."""
    return silver.withColumn(q.SALARY, band_value(column(q.SALARY_BAND), bands))


def aggregate_level_salaries(histogram_df: DataFrame) -> DataFrame:
    """Compute the median and mean per wave and level from a salary histogram. `n` counts non-null salaries."""
    stats_df = summarise_histogram(histogram_df, [WAVE, q.LEVEL], q.SALARY)
    return stats_df.select(
        WAVE, q.LEVEL, "mediana", "media", F.col("value_count").alias("n")
    )


def aggregate_median_salaries(
    histogram_df: DataFrame, group_col: str, min_group_size: int = 1
) -> DataFrame:
    """Compute the median per group from a salary histogram. `n` includes respondents with a null salary."""
    stats_df = summarise_histogram(histogram_df, [group_col], q.SALARY).filter(
        F.col("row_count") >= min_group_size
    )
    return stats_df.select(column(group_col), "mediana", F.col("row_count").alias("n"))


def _build_gender_by_level(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return counts(silver, [q.LEVEL, q.GENDER], weight)


def _build_salary_by_level(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return aggregate_level_salaries(counts(silver, [WAVE, q.LEVEL, q.SALARY], weight))


def _build_llm_adoption(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return compute_adoption(silver, q.USES_LLM, [WAVE], weight).withColumnRenamed(
        "usa", "usa_llm"
    )


def _build_tech_adoption(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return compute_multi_adoption(
        silver,
        [flag for flag in q.TECHNOLOGIES if flag in silver.columns],
        "tecnologia",
        weight,
    )


def _build_region_by_level(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return counts(silver, [q.REGION, q.LEVEL], weight)


def _build_salary_by_role(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return aggregate_median_salaries(
        counts(silver, [q.ROLE, q.SALARY], weight), q.ROLE, q.MIN_GROUP_SIZE
    )


def _build_salary_by_education(
    silver: DataFrame, weight: str | None = None
) -> DataFrame:
    return aggregate_median_salaries(
        counts(silver, [q.EDUCATION, q.SALARY], weight), q.EDUCATION
    )


def _build_work_model(silver: DataFrame, weight: str | None = None) -> DataFrame:
    return counts(answered(silver, q.WORK_MODEL), [WAVE, q.WORK_MODEL], weight)


@dataclass(frozen=True)
class Mart:
    """A Gold table definition: name, key columns, source columns and a builder that takes Silver with salaries.

    `build` returns the same result from Silver pre-aggregated by `grouping` when `weight` names the count column.
    The table is skipped if `optional_question` is missing from Silver.
    """

    name: str
    keys: tuple[str, ...]
    build: Callable[..., DataFrame]
    reads: tuple[str, ...]
    optional_question: str | None = None

    def can_be_built_from(self, questions: Sequence[str]) -> bool:
        return self.optional_question is None or self.optional_question in questions

    def grouping(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of `columns` this table depends on, using the estimated salary in place of the band."""
        required_columns = {
            q.SALARY if name == q.SALARY_BAND else name
            for name in (*self.keys, *self.reads)
        }
        return [name for name in columns if name in required_columns]


GENDER_BY_LEVEL = Mart(
    "genero_por_nivel", (q.LEVEL, q.GENDER), _build_gender_by_level, (q.LEVEL, q.GENDER)
)
SALARY_BY_LEVEL = Mart(
    "salario_por_nivel",
    (WAVE, q.LEVEL),
    _build_salary_by_level,
    (q.LEVEL, q.SALARY_BAND),
)
LLM_ADOPTION = Mart(
    "adocao_ia", (WAVE,), _build_llm_adoption, (q.USES_LLM,), q.USES_LLM
)
TECH_ADOPTION = Mart(
    "tecnologia", ("tecnologia",), _build_tech_adoption, q.TECHNOLOGIES
)
REGION_BY_LEVEL = Mart(
    "regiao_por_nivel",
    (q.REGION, q.LEVEL),
    _build_region_by_level,
    (q.REGION, q.LEVEL),
    q.REGION,
)
SALARY_BY_ROLE = Mart(
    "cargo_salario", (q.ROLE,), _build_salary_by_role, (q.ROLE, q.SALARY_BAND), q.ROLE
)
SALARY_BY_EDUCATION = Mart(
    "ensino_salario",
    (q.EDUCATION,),
    _build_salary_by_education,
    (q.EDUCATION, q.SALARY_BAND),
    q.EDUCATION,
)
WORK_MODEL = Mart(
    "modelo_trabalho",
    (WAVE, q.WORK_MODEL),
    _build_work_model,
    (q.WORK_MODEL,),
    q.WORK_MODEL,
)

MARTS = (
    GENDER_BY_LEVEL,
    SALARY_BY_LEVEL,
    LLM_ADOPTION,
    TECH_ADOPTION,
    REGION_BY_LEVEL,
    SALARY_BY_ROLE,
    SALARY_BY_EDUCATION,
    WORK_MODEL,
)
