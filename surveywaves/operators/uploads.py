"""Validate and parse manually uploaded CSV files, stored one per row in `csv_text`.

File contents are never shuffled: each file is validated and parsed in the task that reads it, so a malformed
file cannot affect another. A file is a single table value, so even the largest fits a task's normal input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import with_column_evaluated_once, typed_literal
from surveywaves.functions.csv_text import (
    csv_fields,
    split_csv_records,
    extract_header_record,
    is_cut_off,
)
from surveywaves.names import CELLS, WAVE
from surveywaves.operators.layout import Layout
from surveywaves.operators.survey import Survey
from surveywaves.spec import Wave

ACCEPTED_STATUSES = ("ok", "reordered")
# Columns that identify a record's source, in the sort order used to determine the latest correction.
PROVENANCE_COLUMNS = ("uploaded_at", "upload_id", "record_no")


def _parse_data_records(files_df: DataFrame) -> DataFrame:
    """Explode each file's text into one row per record after the header, with a 1-based `record_no` and `fields`."""
    records_df = files_df.select(
        "*",
        F.posexplode(split_csv_records(F.col("csv_text"))).alias("record_no", "record"),
    )
    data_records_df = records_df.drop("csv_text").filter(F.col("record_no") > 0)
    return data_records_df.withColumn("fields", csv_fields(F.col("record"))).drop(
        "record"
    )


def record_count() -> Column:
    """Count the records in a file, excluding the header."""
    return F.size(split_csv_records(F.col("csv_text"))) - 1


def describe_records(uploads_df: DataFrame) -> DataFrame:
    """Return each record's field, non-empty field and character counts and its longest field. Skips truncated files."""
    complete_files_df = uploads_df.filter(~is_cut_off(F.col("csv_text"))).select(
        "upload_id", "csv_text"
    )
    records_df = _parse_data_records(complete_files_df).withColumn(
        "lengths", F.transform("fields", lambda field: F.length(field))
    )
    max_length = F.array_max("lengths")
    return records_df.select(
        "upload_id",
        "record_no",
        F.size("fields").alias("field_count"),
        F.size(F.array_remove("lengths", 0)).alias("filled"),
        F.aggregate(
            "lengths", F.lit(0).cast("bigint"), lambda total, length: total + length
        ).alias("chars"),
        F.when(
            max_length > 0,
            F.get("fields", F.array_position("lengths", max_length).cast("int") - 1),
        ).alias("longest"),
    )


def with_status(uploads_df: DataFrame, waves: Sequence[Wave]) -> DataFrame:
    """Add each file's `header`, the `declared` header of its wave, and its validation `status`.

    The status is `unknown_wave`, `empty`, `cut_off`, `ok`, `reordered` (the same headers in a different
    order) or `mismatch`. Headers are compared exactly.
    """
    csv_text = F.col("csv_text")
    header = F.col("header")
    declared_header = F.col("declared")
    headers_by_wave = typed_literal(
        {wave.label: wave.headers for wave in waves}, "map<string,array<string>>"
    )
    with_headers_df = uploads_df.withColumn(
        "header", extract_header_record(csv_text)
    ).withColumns(
        {
            "header": csv_fields(header),
            "declared": F.try_element_at(headers_by_wave, F.col(WAVE)),
        }
    )
    status = (
        F.when(declared_header.isNull(), "unknown_wave")
        .when(is_cut_off(csv_text), "cut_off")
        .when(header.isNull(), "empty")
        .when(header == declared_header, "ok")
        .when(F.sort_array(header) == F.sort_array(declared_header), "reordered")
        .otherwise("mismatch")
    )
    return with_column_evaluated_once(with_headers_df, "status", status)


def check_headers(validated_df: DataFrame) -> DataFrame:
    """Report each file's status and, if it is readable, its counts of missing headers, unexpected headers and records."""
    is_readable = F.col("status").isin(*ACCEPTED_STATUSES, "mismatch")
    return validated_df.select(
        "upload_id",
        "status",
        F.when(is_readable, F.size(F.array_except("declared", "header"))).alias(
            "missing_headers"
        ),
        F.when(is_readable, F.size(F.array_except("header", "declared"))).alias(
            "unexpected_headers"
        ),
        F.when(is_readable, record_count()).alias("record_count"),
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full contents and status."""
    return validated_df.filter(~F.col("status").isin(*ACCEPTED_STATUSES)).drop(
        "header", "declared"
    )


def get_accepted_records(validated_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the records of accepted files in the Silver schema, preceded by `PROVENANCE_COLUMNS`.

    For reordered files, the column mapping is computed once per file and used to restore the declared field order.
    """
    positions = F.transform(
        "declared", lambda name: F.array_position("header", name).cast("int") - 1
    )
    accepted_df = validated_df.filter(F.col("status").isin(*ACCEPTED_STATUSES)).select(
        "upload_id",
        "uploaded_at",
        WAVE,
        "csv_text",
        F.when(F.col("status") == "reordered", positions).alias("places"),
    )
    cells = F.coalesce(
        F.transform("places", lambda position: F.get("fields", position)),
        F.col("fields"),
    )
    return Survey(
        with_column_evaluated_once(_parse_data_records(accepted_df), CELLS, cells),
        layout,
    ).silver(keep=PROVENANCE_COLUMNS)


def summarise_uploads(validated_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the file count, loaded record count and latest upload time per wave and status."""
    record_counts_df = records_df.groupBy("upload_id").count()
    return (
        validated_df.join(record_counts_df, "upload_id", "left")
        .groupBy(WAVE, "status")
        .agg(
            F.count("*").alias("file_count"),
            F.sum(F.coalesce("count", F.lit(0))).alias("records_loaded"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
