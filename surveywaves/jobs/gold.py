"""Silver to Gold: write the aggregate tables and register them in the catalog."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.labour.marts import (
    MARTS,
    REQUIRED_QUESTIONS,
    WORK_MODEL,
    Mart,
    with_salary,
)
from surveywaves.labour.questions import SALARY_BANDS
from surveywaves.names import WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.counts import counts, count_by_groupings
from surveywaves.session import run_concurrently
from surveywaves.sources import catalog
from surveywaves.sources.scans import scan_table
from surveywaves.sources.storage import (
    RunMetric,
    Folders,
    StoredTable,
    open_table,
    read_summary,
    build_size_metrics,
    write_summary,
    write_table,
)
from surveywaves.spec import Band


def _summary_item_name(mart: Mart) -> str:
    return f"gold/{mart.name}"


def _row_count_metric(mart: Mart, gold_tables: Mapping[str, StoredTable]) -> RunMetric:
    if mart.name in gold_tables:
        return RunMetric(
            _summary_item_name(mart), "linhas", gold_tables[mart.name].row_count
        )
    return RunMetric(
        _summary_item_name(mart),
        "linhas",
        None,
        f"skipped: Silver lacks '{mart.optional_question}'",
    )


def _wave_coverage_metric(
    mart: Mart, gold_tables: Mapping[str, StoredTable]
) -> RunMetric:
    if mart.name not in gold_tables:
        return RunMetric(_summary_item_name(mart), "anos_presentes", None)
    waves = (
        gold_tables[mart.name].rows.agg(F.sort_array(F.collect_set(WAVE))).first()[0]
    )
    return RunMetric(
        _summary_item_name(mart), "anos_presentes", len(waves), ", ".join(waves)
    )


def run_gold(
    spark: SparkSession,
    silver_path: str,
    root: str,
    bands: Sequence[Band] = SALARY_BANDS,
    unchanged: Collection[Mart] = (),
) -> dict[str, StoredTable]:
    """Overwrite each Gold table whose source questions exist in Silver, then write the run summary.

    A single column-pruned scan computes the group counts for all tables, which are then built concurrently.
    Existing tables listed in `unchanged` are not rewritten.
    """
    folders = Folders(root)
    silver_df = scan_table(spark, silver_path)
    missing_columns = [
        name for name in (*REQUIRED_QUESTIONS, WAVE) if name not in silver_df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Silver at {silver_path} lacks the required columns {missing_columns}"
        )

    salaries_df = with_salary(silver_df, bands)
    marts = [mart for mart in MARTS if mart.can_be_built_from(silver_df.columns)]
    stale_marts = [mart for mart in marts if mart not in unchanged]
    counts_by_mart = dict(
        zip(
            stale_marts,
            count_by_groupings(
                salaries_df,
                [mart.grouping(salaries_df.columns) for mart in stale_marts],
            ),
        )
    )

    def write_or_open_mart(mart: Mart) -> tuple[str, StoredTable]:
        path = folders.gold(mart.name)
        if mart in unchanged:
            return mart.name, open_table(spark, path)
        return mart.name, write_table(
            mart.build(counts_by_mart[mart], weight="n"), path
        )

    gold_tables = dict(run_concurrently(spark, write_or_open_mart, marts))

    # Each grouping counts every Silver row exactly once, so any of them sums to the total row count.
    silver_row_count = (
        counts(counts_by_mart[stale_marts[0]], [], weight="n").first().n
        if stale_marts
        else silver_df.count()
    )
    metrics = [
        *build_size_metrics("silver", StoredTable(silver_df, silver_row_count)),
        *[_row_count_metric(mart, gold_tables) for mart in MARTS],
        _wave_coverage_metric(WORK_MODEL, gold_tables),
    ]
    write_summary(spark, metrics, folders.gold_summary)
    return gold_tables


def read_written_marts(spark: SparkSession, folders: Folders) -> list[Mart]:
    """Return the marts written by the last Gold run, according to its run summary."""
    written_items = {
        row.item
        for row in read_summary(spark, folders.gold_summary)
        .filter("valor IS NOT NULL")
        .collect()
    }
    return [mart for mart in MARTS if _summary_item_name(mart) in written_items]


def publish_gold(spark: SparkSession, root: str, namespace: str) -> list[str]:
    """Register the tables from the last Gold run in `namespace` and return the namespace's table names.

    The run summary determines which tables were written. Skipped tables are unregistered so that
    stale output from an earlier run is not mistaken for current data.
    """
    folders = Folders(root)
    written_marts = read_written_marts(spark, folders)

    def sync_catalog_entry(mart: Mart) -> None:
        if mart in written_marts:
            catalog.register_table(spark, namespace, mart.name, folders.gold(mart.name))
        else:
            catalog.unregister_table(spark, namespace, mart.name)

    catalog.create_namespace(spark, namespace, folders.namespace)
    run_concurrently(spark, sync_catalog_entry, MARTS)
    return catalog.list_tables(spark, namespace)


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the columns and row count of every table in `namespace`, which must not be empty."""
    tables = catalog.list_tables(spark, namespace)
    return union_tables(
        run_concurrently(
            spark, lambda table: catalog.describe_table(spark, namespace, table), tables
        )
    )
