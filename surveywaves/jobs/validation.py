"""Reconcile Gold against Bronze: each table must count every respondent or exclude them for a known reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.jobs.bronze import read_landed_waves, open_bronze
from surveywaves.jobs.gold import read_written_marts
from surveywaves.jobs.silver import union_waves
from surveywaves.labour import marts
from surveywaves.labour import questions as q
from surveywaves.names import WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.counts import counts
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.layout import resolve_layout
from surveywaves.session import create_local_dataframe
from surveywaves.sources.storage import Folders, StoredTable, write_table
from surveywaves.spec import Aliases, Band

_RECONCILIATION_CATEGORIES = ("counted", "no_answer", "unknown_band", "small_group")
# Marts reconciled per wave, mapped to the question a respondent must answer to be included.
_REQUIRED_QUESTION_BY_MART = {
    marts.SALARY_BY_LEVEL: q.SALARY_BAND,
    marts.LLM_ADOPTION: q.USES_LLM,
    marts.WORK_MODEL: q.WORK_MODEL,
}


class GoldReconciliationError(Exception):
    """Raised when a Gold table's respondent counts do not reconcile with Bronze."""


def _to_reconciliation_entries(
    df: DataFrame, group_key: Column, **measures: Column
) -> DataFrame:
    """Project rows onto the reconciliation schema. Omitted measures default to 0."""
    measure_cols = [
        measures.get(name, F.lit(0)).cast("bigint").alias(name)
        for name in ("linhas", *_RECONCILIATION_CATEGORIES)
    ]
    return df.select(group_key.cast("string").alias("parte"), *measure_cols)


def _build_bronze_entries(mart: marts.Mart, responses_df: DataFrame) -> DataFrame:
    """Build reconciliation entries for all Bronze rows, recording any reason the mart excludes them."""

    def is_unanswered(question: str) -> Column:
        return (
            column(question).isNull()
            if question in responses_df.columns
            else F.lit(True)
        )

    one, null_key = F.lit(1), F.lit(None)
    if mart in _REQUIRED_QUESTION_BY_MART:
        is_missing = is_unanswered(_REQUIRED_QUESTION_BY_MART[mart])
        is_unknown_band = (
            F.lit(mart == marts.SALARY_BY_LEVEL) & ~is_missing & is_unanswered(q.SALARY)
        )
        return _to_reconciliation_entries(
            responses_df,
            F.col(WAVE),
            linhas=one,
            no_answer=is_missing,
            unknown_band=is_unknown_band,
        )
    if mart == marts.TECH_ADOPTION:
        missing_by_flag = F.create_map(
            *[
                expr
                for flag in q.TECHNOLOGIES
                for expr in (F.lit(flag), is_unanswered(flag))
            ]
        )
        flags_df = responses_df.select(
            F.explode(missing_by_flag).alias("flag", "missing")
        )
        return _to_reconciliation_entries(
            flags_df, F.col("flag"), linhas=one, no_answer=F.col("missing")
        )
    if mart == marts.SALARY_BY_ROLE:
        suppressed_count = F.when(F.col("n") < q.MIN_GROUP_SIZE, F.col("n")).otherwise(
            0
        )
        return _to_reconciliation_entries(
            counts(responses_df, [q.ROLE]),
            null_key,
            linhas=F.col("n"),
            small_group=suppressed_count,
        )
    return _to_reconciliation_entries(responses_df, null_key, linhas=one)


def _reconcile_mart(
    mart: marts.Mart,
    gold_df: DataFrame,
    responses_df: DataFrame,
    wave_labels: Sequence[str],
) -> DataFrame:
    if mart == marts.TECH_ADOPTION:
        group_key = F.col("tecnologia")
        groups_df = gold_df.select("tecnologia").distinct().toDF("parte")
    else:
        group_key, group_values = (
            (F.col(WAVE), wave_labels)
            if mart in _REQUIRED_QUESTION_BY_MART
            else (F.lit(None), [None])
        )
        groups_df = create_local_dataframe(
            gold_df.sparkSession, zip(group_values), "parte string"
        )
    gold_entries_df = _to_reconciliation_entries(
        gold_df.withColumnRenamed("respondentes_bloco", "n"),
        group_key,
        counted=F.col("n"),
    )
    entries_df = gold_entries_df.unionByName(_build_bronze_entries(mart, responses_df))
    totals_df = entries_df.groupBy("parte").agg(
        *[F.sum(name).alias(name) for name in ("linhas", *_RECONCILIATION_CATEGORIES)]
    )
    is_balanced = (
        sum(map(F.col, _RECONCILIATION_CATEGORIES)) == F.col("linhas")
    ).alias("balanced")
    return (
        join_lookup(groups_df, totals_df, ["parte"], "left")
        .fillna(0)
        .select(F.lit(mart.name).alias("tabela"), "*", is_balanced)
    )


def validate_gold(
    spark: SparkSession,
    root: str,
    styles: Mapping[str, str],
    aliases: Aliases,
    bands: Sequence[Band] = q.SALARY_BANDS,
) -> StoredTable:
    """Overwrite the run's validation table and raise `GoldReconciliationError` if any row fails to reconcile.

    Expected counts come from Bronze and the column catalog, never from Silver, so errors in Silver are caught too.
    """
    folders = Folders(root)
    layout = resolve_layout(spark, read_landed_waves(spark, folders, styles), aliases)
    pruned_layout = layout.of_questions(
        [question for mart in marts.MARTS for question in mart.reads]
    )
    responses_df = marts.with_salary(
        union_waves(open_bronze(spark, folders, layout.labels), pruned_layout), bands
    )
    reconciliation_dfs = [
        _reconcile_mart(
            mart,
            spark.read.parquet(folders.gold(mart.name)),
            responses_df,
            layout.labels,
        )
        for mart in read_written_marts(spark, folders)
    ]
    validation_table = write_table(union_tables(reconciliation_dfs), folders.validation)
    failures = (
        validation_table.rows.filter("NOT balanced")
        .select(F.concat_ws(" ", "tabela", "parte"))
        .collect()
    )
    if failures:
        raise GoldReconciliationError(
            f"see {folders.validation} on {', '.join(sorted(name for name, in failures))}"
        )
    return validation_table
