"""Run a batch job on the input tables, in a new directory under the shared scratch root, and return its output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.jobs.append import REPORT_SCHEMA, append_wave
from surveywaves.jobs.bronze import land_bronze, profile_bronze, read_catalog
from surveywaves.jobs.crosswalk import run_crosswalk
from surveywaves.jobs.current import open_current_silver, upsert_backlog
from surveywaves.jobs.gold import describe_namespace, publish_gold, run_gold
from surveywaves.jobs.refresh import RoleSalaryRefresh
from surveywaves.jobs.silver import build_silver
from surveywaves.jobs.validation import validate_gold
from surveywaves.labour import questions as q
from surveywaves.labour.marts import MARTS, Mart
from surveywaves.names import RECEIVED_AT, RESPONSE_ID, WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.plans.common import (
    GOLD_MEASURES,
    select_or_null,
    build_silver_overview,
    standardise_key_columns,
    normalize_column_names,
    with_common_measures,
)
from surveywaves.session import create_local_dataframe, new_scratch_path
from surveywaves.sources.batches import BATCH_COLUMN
from surveywaves.sources.raw import RawWave, wave_from_records
from surveywaves.sources.storage import Folders, StoredTable, read_summary, write_table
from surveywaves.sources.tables import (
    read_aliases,
    read_archive,
    read_bands,
    read_survey,
    read_table,
    read_waves,
)


def _read_raw_waves(spark: SparkSession, data_dir: str) -> list[RawWave]:
    records_df = read_table(spark, data_dir, "responses")
    return [wave_from_records(records_df, wave) for wave in read_waves(spark, data_dir)]


def _get_header_styles(raw_waves: list[RawWave]) -> dict[str, str]:
    return {raw_wave.wave.label: raw_wave.wave.header_style for raw_wave in raw_waves}


def _store_gold(
    spark: SparkSession, data_dir: str, root: str
) -> dict[str, StoredTable]:
    silver_path = Folders(root).silver
    write_table(read_survey(spark, data_dir).silver(), silver_path)
    return run_gold(spark, silver_path, root, read_bands(spark, data_dir))


def _to_common_schema(mart: Mart, mart_df: DataFrame) -> DataFrame:
    renamed_df = with_common_measures(mart_df)
    return renamed_df.select(
        F.lit(mart.name).alias("tabela"),
        *standardise_key_columns(mart.keys),
        *select_or_null(renamed_df, GOLD_MEASURES),
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every declared wave in Bronze and profile each stored column."""
    paths = Folders(new_scratch_path(spark, "bronze"))
    bronze_tables = land_bronze(spark, _read_raw_waves(spark, data_dir), paths)
    return profile_bronze(read_catalog(spark, paths), bronze_tables)


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, build Gold from it, and return the union of the written Gold tables in a common schema."""
    gold_tables = _store_gold(spark, data_dir, new_scratch_path(spark, "gold"))
    return union_tables(
        [
            _to_common_schema(mart, gold_tables[mart.name].rows)
            for mart in MARTS
            if mart.name in gold_tables
        ]
    )


def catalog_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold, register it in a new catalog namespace, and describe the registered tables."""
    root = new_scratch_path(spark, "publish")
    namespace = f"gold_{uuid.uuid4().hex}"
    _store_gold(spark, data_dir, root)
    publish_gold(spark, root, namespace)
    return describe_namespace(spark, namespace)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze, Silver and Gold, and return the metrics from the Silver and Gold run summaries."""
    paths = Folders(new_scratch_path(spark, "run"))
    build_silver(
        spark,
        _read_raw_waves(spark, data_dir),
        read_aliases(spark, data_dir),
        paths.root,
    )
    run_gold(spark, paths.silver, paths.root, read_bands(spark, data_dir))
    return (
        read_summary(spark, paths.silver_summary, paths.gold_summary)
        .drop("nota")
        .distinct()
    )


def gold_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze, Silver and Gold, and reconcile each Gold table against the Bronze row counts."""
    paths = Folders(new_scratch_path(spark, "validation"))
    raw_waves = _read_raw_waves(spark, data_dir)
    aliases = read_aliases(spark, data_dir)
    bands = read_bands(spark, data_dir)
    build_silver(spark, raw_waves, aliases, paths.root)
    run_gold(spark, paths.silver, paths.root, bands)
    return validate_gold(
        spark, paths.root, _get_header_styles(raw_waves), aliases, bands
    ).rows


def crosswalk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the whole archive, and return every stored column with its code, key and status."""
    return run_crosswalk(
        read_archive(spark, data_dir), new_scratch_path(spark, "crosswalk")
    ).columns.rows


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses in two chronological batches, and return an overview of the resulting Silver table."""
    survey = read_survey(spark, data_dir)
    silver_table = open_current_silver(spark, new_scratch_path(spark, "upsert"))
    upsert_backlog(silver_table, survey, batch_count=2)
    output_cols = [RESPONSE_ID, WAVE, RECEIVED_AT, q.LEVEL, q.SALARY_BAND, q.WORK_MODEL]
    return build_silver_overview(
        silver_table.read(), survey.layout.questions, output_cols
    )


def wave_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver without the latest wave, append that wave, and report which questions are retained."""
    raw_waves = _read_raw_waves(spark, data_dir)
    if len(raw_waves) < 2:
        return create_local_dataframe(spark, [], REPORT_SCHEMA)
    *previous_waves, latest_wave = raw_waves
    root = new_scratch_path(spark, "append")
    aliases = read_aliases(spark, data_dir)
    build_silver(spark, previous_waves, aliases, root)
    return append_wave(
        spark, latest_wave, _get_header_styles(previous_waves), aliases, root
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the salary-by-role table by arrival year, and return every published snapshot."""
    refresh = RoleSalaryRefresh(
        spark, new_scratch_path(spark, "refresh"), read_bands(spark, data_dir)
    )
    refresh.apply_by_year(read_survey(spark, data_dir, with_aliases=False))
    batch_year = F.col(BATCH_COLUMN).cast("int").alias("batch_year")
    return normalize_column_names(
        refresh.published.read().select(batch_year, column(q.ROLE), "mediana", "n")
    )
