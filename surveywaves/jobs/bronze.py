"""Ingest each wave unchanged as Parquet, with a catalog that maps Bronze columns to their original headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.headers import bronze_column_name
from surveywaves.names import BRONZE_COLUMN, HEADER, WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.counts import compute_column_sizes
from surveywaves.operators.crosswalk import explode_headers
from surveywaves.session import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
)
from surveywaves.sources.filesystem import list_completed_folders, list_matching_names
from surveywaves.sources.raw import RawWave
from surveywaves.sources.storage import Folders, StoredTable, open_table, write_table
from surveywaves.spec import Wave

MAX_CATALOG_ROWS = 1_000_000


def write_catalog(
    spark: SparkSession, waves: Sequence[Wave], paths: Folders
) -> StoredTable:
    """Overwrite the column catalog: one row per wave and Bronze column, with its original header."""
    records = [(wave.label, wave.headers) for wave in waves]
    columns_df = explode_headers(
        create_local_dataframe(spark, records, f"{WAVE} string, headers array<string>")
    )
    catalog_df = columns_df.select(
        WAVE, bronze_column_name(F.col("column_no")).alias(BRONZE_COLUMN), HEADER
    )
    return write_table(catalog_df, paths.column_catalog)


def read_catalog(spark: SparkSession, paths: Folders) -> DataFrame:
    return spark.read.schema(
        f"{WAVE} string, {BRONZE_COLUMN} string, {HEADER} string"
    ).parquet(paths.column_catalog)


def read_landed_headers(
    spark: SparkSession, paths: Folders
) -> dict[str, tuple[str, ...]]:
    """Read each ingested wave's headers from the column catalog, in column order."""
    rows = collect_bounded(
        read_catalog(spark, paths), MAX_CATALOG_ROWS, "columns in the catalog"
    )
    headers: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda row: int(row[BRONZE_COLUMN][1:])):
        headers.setdefault(row[WAVE], []).append(row[HEADER])
    return {label: tuple(wave_headers) for label, wave_headers in headers.items()}


def read_landed_waves(
    spark: SparkSession, paths: Folders, styles: Mapping[str, str]
) -> list[Wave]:
    """Load the wave definitions of an existing run. `styles` maps wave labels to header styles, oldest first."""
    headers = read_landed_headers(spark, paths)
    if set(headers) != set(styles):
        raise ValueError(
            f"{paths.root} holds the waves {sorted(headers)}, not {sorted(styles)}"
        )
    return [Wave(label, style, headers[label]) for label, style in styles.items()]


def open_bronze(
    spark: SparkSession, paths: Folders, labels: Sequence[str]
) -> dict[str, StoredTable]:
    tables = run_concurrently(
        spark, lambda label: open_table(spark, paths.bronze(label), large=True), labels
    )
    return dict(zip(labels, tables))


def _check_no_undeclared_waves(
    spark: SparkSession, labels: set[str], paths: Folders
) -> None:
    existing_headers = (
        read_landed_headers(spark, paths)
        if list_completed_folders(spark, paths.column_catalog)
        else {}
    )
    orphaned_paths = [
        path
        for path in map(paths.bronze, sorted(set(existing_headers) - labels))
        if list_matching_names(spark, path)
    ]
    if orphaned_paths:
        raise ValueError(
            f"{orphaned_paths} hold waves that are no longer declared; remove them or choose a new root"
        )


def land_bronze(
    spark: SparkSession, raw_waves: Sequence[RawWave], paths: Folders
) -> dict[str, StoredTable]:
    """Overwrite one Bronze table per wave, then the column catalog. Raw data is parsed only in this step.

    A rerun overwrites all previous output. If a previously ingested wave is no longer declared, the job fails before
    writing anything: its table may be the only remaining copy of that data, so the owner must decide what to do with it.
    """
    _check_no_undeclared_waves(
        spark, {source.wave.label for source in raw_waves}, paths
    )
    tables = run_concurrently(
        spark,
        lambda source: write_table(
            source.rows, paths.bronze(source.wave.label), large=True
        ),
        raw_waves,
    )
    write_catalog(spark, [source.wave for source in raw_waves], paths)
    return {source.wave.label: table for source, table in zip(raw_waves, tables)}


def profile_bronze(
    catalog_df: DataFrame, tables: Mapping[str, StoredTable]
) -> DataFrame:
    """Return each Bronze column's header, wave row count, non-null answer count and total answer length."""
    sizes_df = union_tables(
        [
            compute_column_sizes(table.rows).withColumn(WAVE, F.lit(label))
            for label, table in tables.items()
        ]
    )
    stats_df = sizes_df.withColumn(
        BRONZE_COLUMN, bronze_column_name(F.col("column_no"))
    ).drop("column_no")
    return (
        catalog_df.join(stats_df, [WAVE, BRONZE_COLUMN], "left")
        .withColumnRenamed("row_count", "linhas")
        .fillna(0)
    )
