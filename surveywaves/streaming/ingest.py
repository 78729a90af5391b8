"""Streaming ingestion of responses and uploaded files. Each job stores its tables and checkpoint under one root path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveywaves.names import DELIVERY_COLUMNS, WAVE
from surveywaves.operators.layout import Layout
from surveywaves.operators.survey import Survey
from surveywaves.operators.uploads import (
    get_accepted_records,
    get_rejected_files,
    summarise_uploads,
    with_status,
)
from surveywaves.session import run_concurrently, ensure_min_parallelism
from surveywaves.sources.batches import BatchStore
from surveywaves.streaming.control import start


class SilverIngest:
    """Append streamed responses to Silver, routing those from undeclared waves to a quarantine table.

    Both queries are stateless, and Spark's file sink commits each micro-batch exactly once.
    """

    def __init__(self, survey: Survey, root: str) -> None:
        self._root = root
        self._streams = {
            "silver": survey.silver(keep=DELIVERY_COLUMNS),
            "quarantine": survey.undeclared,
        }

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        return [
            start(
                stream_df.writeStream.format("parquet").option(
                    "path", f"{self._root}/{name}"
                ),
                f"{self._root}/checkpoint/{name}",
                interval,
            )
            for name, stream_df in self._streams.items()
        ]

    def _read(self, name: str) -> DataFrame:
        stream_df = self._streams[name]
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            f"{self._root}/{name}"
        )

    def silver(self) -> DataFrame:
        return self._read("silver")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")


class UploadIngest:
    """Ingest streamed uploads, quarantine invalid files, and maintain running totals per wave and status."""

    def __init__(self, uploads: DataFrame, layout: Layout, root: str) -> None:
        self._uploads = uploads
        self._layout = layout
        self._root = root
        self.records = BatchStore(uploads.sparkSession, f"{root}/records")
        self.quarantine = BatchStore(uploads.sparkSession, f"{root}/quarantine")
        self.tallies = BatchStore(uploads.sparkSession, f"{root}/tally")

    def load_batch(self, uploads: DataFrame, batch_id: int) -> None:
        """Validate the files in a micro-batch and write the results, caching so validation runs only once."""
        validated_df = with_status(
            ensure_min_parallelism(uploads, "upload_id"), self._layout.waves
        ).persist()
        try:
            self._store(validated_df, batch_id)
        finally:
            validated_df.unpersist()

    def _store(self, validated_df: DataFrame, batch_id: int) -> None:
        """Write accepted records and rejected files. Totals are updated last so they never count an unwritten file."""
        outputs = {
            self.records: get_accepted_records(validated_df, self._layout),
            self.quarantine: get_rejected_files(validated_df),
        }
        run_concurrently(
            validated_df.sparkSession,
            lambda table: table.write(batch_id, outputs[table]),
            outputs,
        )
        self.tallies.accumulate(
            batch_id,
            summarise_uploads(validated_df, self.records.read([batch_id])),
            [WAVE, "status"],
            F.sum("file_count").alias("file_count"),
            F.sum("records_loaded").alias("records_loaded"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        return [
            start(
                self._uploads.writeStream.foreachBatch(self.load_batch),
                f"{self._root}/checkpoint",
                interval,
            )
        ]
