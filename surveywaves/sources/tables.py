"""Read the input tables, stored as `<name>.parquet` files or directories under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.operators.layout import Layout, resolve_layout
from surveywaves.operators.survey import Survey
from surveywaves.session import collect_bounded, ensure_min_parallelism
from surveywaves.spec import Aliases, Band, Wave

SCHEMAS = {
    "responses": (
        "response_id bigint, ano_pesquisa string, invite_id bigint,"
        " submitted_at timestamp, received_at timestamp, cells array<string>"
    ),
    "wave_headers": "ano_pesquisa string, wave_no int, header_style string, headers array<string>",
    "column_aliases": "alias_name string, ano_pesquisa string, coluna_original string",
    "salary_bands": "band_label string, band_value int, band_floor int, band_top int",
    "weight_targets": "pergunta string, resposta string, target_share double",
    "csv_uploads": "upload_id bigint, ano_pesquisa string, file_name string, uploaded_at timestamp, csv_text string",
    "archive_waves": "wave_id bigint, survey_id bigint, wave_no int, header_style string, headers array<string>",
    "alias_reviews": (
        "review_id bigint, wave_id_a bigint, column_no_a int, wave_id_b bigint, column_no_b int,"
        " same_question boolean, filed_at timestamp"
    ),
}

# Waves, aliases, bands and targets are small config tables that are inlined as literals in query plans.
MAX_SETTING_ROWS = 10_000
MICRO_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of `batch_bytes` per micro-batch."""
    # The file stream source treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def _read_settings(spark: SparkSession, data_dir: str, name: str) -> list:
    return collect_bounded(
        read_table(spark, data_dir, name).coalesce(1),
        MAX_SETTING_ROWS,
        f"rows in {name}",
    )


def read_waves(spark: SparkSession, data_dir: str) -> list[Wave]:
    """List the declared waves, oldest first."""
    return [
        Wave(
            row.ano_pesquisa,
            row.header_style,
            tuple(header or "" for header in row.headers),
        )
        for row in sorted(
            _read_settings(spark, data_dir, "wave_headers"), key=lambda row: row.wave_no
        )
    ]


def _to_nested_dict(rows: list) -> dict:
    nested: dict = {}
    for outer_key, inner_key, value in sorted(rows):
        nested.setdefault(outer_key, {})[inner_key] = value
    return nested


def read_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    return _to_nested_dict(_read_settings(spark, data_dir, "column_aliases"))


def read_targets(spark: SparkSession, data_dir: str) -> dict[str, dict[str, float]]:
    """Return the target population share of each answer, keyed by question."""
    return _to_nested_dict(_read_settings(spark, data_dir, "weight_targets"))


def read_bands(spark: SparkSession, data_dir: str) -> list[Band]:
    return sorted(
        (Band(*row) for row in _read_settings(spark, data_dir, "salary_bands")),
        key=lambda band: band.floor,
    )


def read_layout(
    spark: SparkSession, data_dir: str, with_aliases: bool = True
) -> Layout:
    return resolve_layout(
        spark,
        read_waves(spark, data_dir),
        read_aliases(spark, data_dir) if with_aliases else None,
    )


def read_survey(
    spark: SparkSession, data_dir: str, with_aliases: bool = True
) -> Survey:
    return Survey(
        read_table(spark, data_dir, "responses"),
        read_layout(spark, data_dir, with_aliases),
    )


def stream_survey(
    spark: SparkSession, data_dir: str, with_aliases: bool = True
) -> Survey:
    return Survey(
        stream_table(spark, data_dir, "responses"),
        read_layout(spark, data_dir, with_aliases),
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "archive_waves"), "wave_id"
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        read_table(spark, data_dir, "csv_uploads"), "upload_id"
    )
