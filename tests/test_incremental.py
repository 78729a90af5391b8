"""Tests that incremental loads produce the same rows regardless of batch boundaries, replays or interruptions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from surveywaves import Survey
from surveywaves.jobs.current import open_current_silver, merge_uploads, upsert
from surveywaves.jobs.refresh import RoleSalaryRefresh
from surveywaves.labour import questions as q
from surveywaves.names import DELIVERY_COLUMNS
from surveywaves.operators.uploads import (
    get_accepted_records,
    get_rejected_files,
    with_status,
)
from surveywaves.plans.common import normalize_column_names
from surveywaves.plans.statements import statement
from surveywaves.session import create_local_dataframe
from surveywaves.sources.batches import BATCH_COLUMN, BatchStore
from surveywaves.sources.keyed_table import BUCKET_COLUMN, KeyedTable
from surveywaves.sources.tables import (
    read_layout,
    read_survey,
    read_uploads,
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
from tests.compare import assert_matches_sql, rows
from tests.made_up import make_dirty_tables, write_tables


def make_key_value_df(spark, *values):
    return create_local_dataframe(spark, values, "k int, v string")


def test_keyed_table_upserts_rows_across_buckets(spark, tmp_path):
    expected = {}
    for step, key in enumerate([1, 2, None, 1, None, 3]):
        table = KeyedTable(spark, str(tmp_path), ["k"], bucket_count=3, ids_per_run=2)
        table.put(make_key_value_df(spark, (key, f"v{step}"), (9, f"v{step}")))
        expected |= {key: f"v{step}", 9: f"v{step}"}
        assert rows(table.read()) == rows(make_key_value_df(spark, *expected.items()))
    assert BatchStore(spark, str(tmp_path / "manifests")).numbers() == list(range(6))
    with pytest.raises(ValueError, match="differ in the columns"):
        table.put(make_key_value_df(spark).drop("v"))


def test_uncommitted_files_are_never_read(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.put(make_key_value_df(spark, (1, "old")))
    uncommitted_df = make_key_value_df(spark, (1, "lost"), (5, "lost"))
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "version-1" / f"{BUCKET_COLUMN}=0"))
    assert rows(table.read()) == [(1, "old")]
    table.put(make_key_value_df(spark, (2, "new")))
    assert rows(table.read()) == [(1, "old"), (2, "new")]


def test_writes_are_visible_to_reader_without_relisting_batches(
    spark, tmp_path, monkeypatch
):
    writer, reader = (KeyedTable(spark, str(tmp_path), ["k"]) for _ in range(2))
    totals = BatchStore(spark, f"{tmp_path}/sums")
    for batch_id in range(3):
        writer.put(make_key_value_df(spark, (1, f"v{batch_id}")))
        assert rows(reader.read()) == [(1, f"v{batch_id}")]
        assert rows(
            totals.accumulate(batch_id, spark.range(1, 2), [], F.sum("id").alias("id"))
        ) == [(batch_id + 1,)]
        monkeypatch.setattr(BatchStore, "numbers", None)


def test_out_of_order_and_replayed_upserts_match_current_silver(
    spark, awkward_dir, tmp_path
):
    survey = read_survey(spark, awkward_dir)
    for batch_id in (2, 0, 1, 2):
        batch_df = survey.records.filter(
            F.pmod(F.hash("received_at"), F.lit(3)) == batch_id
        )
        upsert(
            open_current_silver(spark, str(tmp_path)), Survey(batch_df, survey.layout)
        )
    expected_df = survey.current()
    assert rows(
        open_current_silver(spark, str(tmp_path)).read().select(*expected_df.columns)
    ) == rows(expected_df)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    survey = read_survey(spark, awkward_dir)
    uploads_df = read_uploads(spark, awkward_dir)
    table = open_current_silver(spark, str(tmp_path))
    error_expr = F.raise_error("executor lost").cast("string")
    upsert(table, survey)
    rows_before = rows(table.read())
    original_put = table.put
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(
            table,
            "put",
            lambda changes: original_put(changes.withColumn(q.LEVEL, error_expr)),
        )
        merge_uploads(table, uploads_df, survey.layout, q.TOKEN)
    assert rows(table.read()) == rows_before

    merge_uploads(table, uploads_df, survey.layout, q.TOKEN)
    merged_rows = rows(table.read())
    merge_uploads(table, uploads_df, survey.layout, q.TOKEN)
    assert rows(table.read()) == merged_rows and len(merged_rows) > len(rows_before)


def test_refresh_is_idempotent_and_rejects_late_batches(spark, awkward_dir, tmp_path):
    silver_df = read_survey(spark, awkward_dir).silver(keep=["response_id"])
    for batch_id in (0, 10, 10, 0, 20):
        refresh = RoleSalaryRefresh(spark, str(tmp_path))
        refresh.apply(
            batch_id, silver_df.filter(10 * F.pmod("response_id", F.lit(3)) == batch_id)
        )
    assert refresh.published.numbers() == [0, 10, 20]
    assert_matches_sql(
        normalize_column_names(refresh.published.last()),
        awkward_dir,
        statement("gold_salary_by_role"),
    )
    with pytest.raises(ValueError, match="too late"):
        refresh.apply(15, silver_df)


def deliveries(input_dir: Path, num_batches: int = 3) -> Iterator[str]:
    """Append responses and uploads to the input tables in batches, yielding the directory after each batch."""
    tables = make_dirty_tables()
    incremental = {name: tables.pop(name) for name in ("responses", "csv_uploads")}
    write_tables(input_dir, tables)
    for batch_id in range(num_batches):
        yield write_tables(
            input_dir,
            {
                name: values[batch_id::num_batches]
                for name, values in incremental.items()
            },
            str(batch_id),
        )


@pytest.fixture
def run_with_stops(monkeypatch):
    """Inject a failure after each table write in the second micro-batch and restart the stream until it completes."""
    original_write = BatchStore.write
    interrupted_paths = set()

    def write_then_fail(self, batch_id, batch_df):
        original_write(self, batch_id, batch_df)
        if batch_id == 1 and self.path not in interrupted_paths:
            interrupted_paths.add(self.path)
            raise InterruptedError

    def run_to_completion(make_job):
        while True:
            job = make_job()
            interruptions_before = len(interrupted_paths)
            with suppress(StreamingQueryException):
                await_queries(job.start())
                return job
            assert (
                len(interrupted_paths) > interruptions_before
            ), "the stream failed by itself"

    monkeypatch.setattr(BatchStore, "write", write_then_fail)
    yield run_to_completion
    assert interrupted_paths


@pytest.mark.parametrize(
    ("name", "make_table"),
    [
        ("stream_gold_salary", LiveSalaries),
        ("stream_daily_fieldwork", LiveFieldwork),
        (
            "stream_current_work_model",
            lambda survey, root: LiveAnswerCounts(survey, root, q.WORK_MODEL),
        ),
    ],
)
def test_live_tables_match_sql_across_batches_and_restarts(
    spark, tmp_path, run_with_stops, name, make_table
):
    for data_dir in deliveries(tmp_path / "in"):
        survey = stream_survey(spark, data_dir)
        table = run_with_stops(lambda: make_table(survey, str(tmp_path / "out")))
        assert_matches_sql(table.read(), data_dir, statement(name))


def test_running_stream_ingests_new_files_without_changing_session_config(
    spark, tmp_path
):
    input_batches = deliveries(tmp_path / "in")
    config_before = spark.conf.getAll
    table = LiveFieldwork(
        stream_survey(spark, next(input_batches)), str(tmp_path / "out")
    )
    (query,) = table.start(interval="100 milliseconds")
    try:
        assert spark.conf.getAll == config_before
        for data_dir in input_batches:
            # Call twice: the first call may return after a poll that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_matches_sql(
                table.read(), data_dir, statement("stream_daily_fieldwork")
            )
    finally:
        query.stop()


def test_streamed_uploads_are_written_exactly_once_despite_failures(
    spark, tmp_path, run_with_stops
):
    for data_dir in deliveries(tmp_path / "in"):
        uploads_df, layout = stream_table(spark, data_dir, "csv_uploads"), read_layout(
            spark, data_dir
        )
        ingest = run_with_stops(
            lambda: UploadIngest(uploads_df, layout, str(tmp_path / "out"))
        )
        assert_matches_sql(
            ingest.tallies.last(), data_dir, statement("stream_upload_ingest")
        )
    validated_df = with_status(read_uploads(spark, data_dir), layout.waves)
    assert rows(ingest.records.read().drop(BATCH_COLUMN)) == rows(
        get_accepted_records(validated_df, layout)
    )
    assert rows(ingest.quarantine.read().drop(BATCH_COLUMN)) == rows(
        get_rejected_files(validated_df)
    )


def test_streamed_responses_reach_silver_or_quarantine_exactly_once_across_restarts(
    spark, tmp_path
):
    for data_dir in deliveries(tmp_path / "in"):
        for _ in range(2):
            ingest = SilverIngest(stream_survey(spark, data_dir), str(tmp_path / "out"))
            await_queries(ingest.start())
    survey = read_survey(spark, data_dir)
    assert rows(ingest.silver()) == rows(survey.silver(keep=DELIVERY_COLUMNS))
    assert (
        rows(ingest.quarantine().drop("cells"))
        == rows(survey.undeclared.drop("cells"))
        != []
    )
