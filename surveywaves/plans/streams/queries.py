"""Run a streaming job until all available input is processed, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveywaves.labour import questions as q
from surveywaves.names import RECEIVED_AT, RESPONSE_ID, WAVE
from surveywaves.plans.common import build_silver_overview
from surveywaves.session import new_scratch_path
from surveywaves.sources.tables import (
    read_bands,
    read_layout,
    stream_survey,
    stream_table,
)
from surveywaves.streaming.control import await_queries
from surveywaves.streaming.ingest import SilverIngest, UploadIngest
from surveywaves.streaming.live_tables import (
    LiveAnswerCounts,
    LiveFieldwork,
    LiveSalaries,
)


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append responses to Silver as they arrive, and return an overview of the stored rows."""
    survey = stream_survey(spark, data_dir)
    ingest = SilverIngest(survey, new_scratch_path(spark, "silver-stream"))
    await_queries(ingest.start())
    output_cols = [RESPONSE_ID, WAVE, RECEIVED_AT, q.LEVEL, q.SALARY_BAND, q.WORK_MODEL]
    return build_silver_overview(ingest.silver(), survey.layout.questions, output_cols)


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load files as they are uploaded, and return the counts per wave and status."""
    uploads_df = stream_table(spark, data_dir, "csv_uploads")
    ingest = UploadIngest(
        uploads_df,
        read_layout(spark, data_dir),
        new_scratch_path(spark, "upload-stream"),
    )
    await_queries(ingest.start())
    return ingest.tallies.last()


def stream_gold_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the salary table by wave and level as responses arrive."""
    survey = stream_survey(spark, data_dir, with_aliases=False)
    live_table = LiveSalaries(
        survey, new_scratch_path(spark, "salary-stream"), read_bands(spark, data_dir)
    )
    await_queries(live_table.start())
    return live_table.read()


def stream_current_work_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain work-model counts using only the latest version of each response."""
    live_table = LiveAnswerCounts(
        stream_survey(spark, data_dir),
        new_scratch_path(spark, "work-model-stream"),
        q.WORK_MODEL,
    )
    await_queries(live_table.start())
    return live_table.read()


def stream_daily_fieldwork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor received records, late arrivals and break-offs by submission date."""
    live_table = LiveFieldwork(
        stream_survey(spark, data_dir, with_aliases=False),
        new_scratch_path(spark, "fieldwork-stream"),
    )
    await_queries(live_table.start())
    return live_table.read()
