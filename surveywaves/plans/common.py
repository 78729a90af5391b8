"""Shared query helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, count_non_null
from surveywaves.labour import questions as q
from surveywaves.labour.marts import Mart, with_salary
from surveywaves.operators.survey import Survey
from surveywaves.sources.tables import read_bands, read_survey
from surveywaves.spec import Band

GOLD_MEASURES = {
    "n": "bigint",
    "mediana": "int",
    "media": "double",
    "usa": "double",
    "pct_adocao": "double",
}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores so they need no quoting in SQL."""
    return df.toDF(*[name.replace(" ", "_") for name in df.columns])


def build_silver_overview(
    silver_df: DataFrame,
    questions: Sequence[str],
    output_cols: Sequence[str],
    then: Sequence[str] = (),
) -> DataFrame:
    """Select `output_cols`, an `answered` count of non-null `questions`, and the `then` columns from Silver.

    Any of `output_cols` missing from Silver is filled with nulls.
    """
    columns = [
        (
            column(name)
            if name in silver_df.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in output_cols
    ]
    return normalize_column_names(
        silver_df.select(*columns, count_non_null(questions).alias("answered"), *then)
    )


def standardise_key_columns(keys: Sequence[str]) -> list[Column]:
    """Alias a table's one or two key columns to common names so that different tables can be unioned."""
    first_key, second_key, *_ = [*map(column, keys), F.lit(None).cast("string")]
    return [first_key.alias("chave_1"), second_key.alias("chave_2")]


def select_or_null(df: DataFrame, column_types: Mapping[str, str]) -> list[Column]:
    """Return an expression for each column in `column_types`, using a typed null if it is missing from `df`."""
    null_cols = {
        name: F.lit(None).cast(dtype).alias(name)
        for name, dtype in column_types.items()
        if name not in df.columns
    }
    return [null_cols.get(name, F.col(name)) for name in column_types]


def with_common_measures(gold_df: DataFrame) -> DataFrame:
    """Rename a Gold table's measure columns to match `GOLD_MEASURES`."""
    return gold_df.withColumnsRenamed({"respondentes_bloco": "n", "usa_llm": "usa"})


def salaries(
    spark: SparkSession, data_dir: str, *questions: str, current: bool = False
) -> DataFrame:
    """Read `questions` with the estimated salary. If `current` is set, keep only each response's latest version."""
    survey = read_survey(spark, data_dir, with_aliases=q.WORK_MODEL in questions)
    align = survey.current if current else survey.silver
    return with_salary(align([*questions, q.SALARY_BAND]), read_bands(spark, data_dir))


def compute_mart(survey: Survey, mart: Mart, bands: Sequence[Band] = ()) -> DataFrame:
    """Compute a Gold table directly from the survey records. The result is empty if the Gold job would skip it."""
    input_questions = [
        q.SALARY_BAND,
        q.LEVEL,
        q.GENDER,
        mart.optional_question,
        *survey.layout.present(q.TECHNOLOGIES),
    ]
    mart_df = mart.build(
        with_salary(survey.silver([name for name in input_questions if name]), bands)
    )
    return (
        mart_df
        if mart.can_be_built_from(survey.layout.questions)
        else mart_df.filter(F.lit(False))
    )


def read_mart(
    spark: SparkSession, data_dir: str, mart: Mart, with_bands: bool = False
) -> DataFrame:
    survey = read_survey(
        spark, data_dir, with_aliases=mart.optional_question == q.WORK_MODEL
    )
    return compute_mart(survey, mart, read_bands(spark, data_dir) if with_bands else ())
