"""Raw to Silver: land Bronze, reconcile the headers and write all waves as one table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from surveywaves.jobs.bronze import land_bronze
from surveywaves.operators.alignment import align_wave, union_tables
from surveywaves.operators.layout import Layout, resolve_layout
from surveywaves.session import run_concurrently
from surveywaves.sources.raw import RawWave, read_csv_wave
from surveywaves.sources.storage import (
    COLUMN_CATALOG,
    RunMetric,
    Folders,
    StoredTable,
    build_size_metrics,
    write_summary,
    write_table,
)
from surveywaves.spec import Aliases, SurveySpec


def union_waves(bronze_tables: Mapping[str, StoredTable], layout: Layout) -> DataFrame:
    """Align the layout's waves to one schema and union them. Only projects Parquet columns, with no shuffle."""
    return union_tables(
        [
            align_wave(bronze_tables[label].rows, layout, label)
            for label in layout.labels
        ]
    )


def collect_silver_metrics(
    bronze_tables: Mapping[str, StoredTable], layout: Layout, silver_table: StoredTable
) -> list[RunMetric]:
    """Return the run metrics: the size of each table and the number of matched questions."""
    return [
        *[
            metric
            for label, table in bronze_tables.items()
            for metric in build_size_metrics(f"bronze/{label}", table)
        ],
        RunMetric(
            f"bronze/{COLUMN_CATALOG}",
            "linhas",
            sum(len(wave.headers) for wave in layout.waves),
        ),
        *build_size_metrics("silver", silver_table),
        RunMetric("silver", "perguntas_completas", len(layout.complete_keys)),
        RunMetric("silver", "perguntas_seguras", len(layout.safe_keys)),
    ]


def write_silver(
    spark: SparkSession,
    bronze_tables: Mapping[str, StoredTable],
    layout: Layout,
    folders: Folders,
) -> StoredTable:
    """Overwrite Silver, then its run summary."""
    silver_table = write_table(
        union_waves(bronze_tables, layout), folders.silver, large=True
    )
    write_summary(
        spark,
        collect_silver_metrics(bronze_tables, layout, silver_table),
        folders.silver_summary,
    )
    return silver_table


def build_silver(
    spark: SparkSession, raw_waves: Sequence[RawWave], aliases: Aliases, root: str
) -> StoredTable:
    """Overwrite Bronze, the column catalog, Silver and finally the run summary under `root`.

    Headers are reconciled first, so an invalid alias fails the job before anything is overwritten.
    """
    folders = Folders(root)
    layout = resolve_layout(spark, [raw_wave.wave for raw_wave in raw_waves], aliases)
    return write_silver(spark, land_bronze(spark, raw_waves, folders), layout, folders)


def run_silver(spark: SparkSession, spec: SurveySpec, root: str) -> StoredTable:
    """Build Silver from each wave's CSV directory. Rows are not filtered, deduplicated, trimmed or recoded."""
    raw_waves = run_concurrently(
        spark, lambda wave_source: read_csv_wave(spark, wave_source), spec.waves
    )
    return build_silver(spark, raw_waves, spec.aliases, root)
