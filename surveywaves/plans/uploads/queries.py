"""Validate, load and merge the files in `csv_uploads`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.jobs.current import (
    open_current_silver,
    merge_uploads,
    upsert,
    with_outcome,
)
from surveywaves.jobs.uploads import ingest_uploads
from surveywaves.labour import questions as q
from surveywaves.names import RESPONSE_ID, WAVE
from surveywaves.operators.uploads import check_headers, describe_records, with_status
from surveywaves.plans.common import build_silver_overview
from surveywaves.session import new_scratch_path
from surveywaves.sources.tables import (
    read_layout,
    read_survey,
    read_uploads,
    read_waves,
)


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every record of every readable file, regardless of its wave or header."""
    return describe_records(read_uploads(spark, data_dir))


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against its wave's declared header to prevent misaligned answers."""
    return check_headers(
        with_status(read_uploads(spark, data_dir), read_waves(spark, data_dir))
    )


def upload_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid files, quarantine the rest, and return an overview of the stored records."""
    layout = read_layout(spark, data_dir)
    records_df = ingest_uploads(
        read_uploads(spark, data_dir), layout, new_scratch_path(spark, "uploads")
    ).records.rows
    output_cols = [
        "upload_id",
        "record_no",
        WAVE,
        q.TOKEN,
        q.LEVEL,
        q.SALARY_BAND,
        q.WORK_MODEL,
    ]
    return build_silver_overview(records_df, layout.questions, output_cols)


def upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current Silver, merge the uploaded corrections into it, and return each row's merge outcome."""
    survey = read_survey(spark, data_dir)
    silver_table = open_current_silver(spark, new_scratch_path(spark, "merge"))
    upsert(silver_table, survey)
    if q.TOKEN in survey.layout.questions:
        merge_uploads(
            silver_table, read_uploads(spark, data_dir), survey.layout, q.TOKEN
        )
    output_cols = [RESPONSE_ID, WAVE, q.TOKEN, q.LEVEL, q.SALARY_BAND]
    return build_silver_overview(
        with_outcome(silver_table.read()),
        survey.layout.questions,
        output_cols,
        then=["upload_id", "outcome"],
    )
