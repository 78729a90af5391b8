"""Keep aggregate tables up to date as responses stream in.

Each micro-batch publishes a full snapshot of its table, so readers never see a partial update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surveywaves.functions.columns import column
from surveywaves.labour import questions as q
from surveywaves.labour.marts import aggregate_level_salaries, with_salary
from surveywaves.names import RECEIVED_AT, RESPONSE_ID, WAVE
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.fieldwork import deliveries
from surveywaves.operators.survey import Survey
from surveywaves.operators.versions import get_latest_records
from surveywaves.sources.batches import BatchStore
from surveywaves.sources.keyed_table import KeyedTable
from surveywaves.spec import Band
from surveywaves.streaming.control import ROCKSDB_STATE_SETTINGS, start, state_settings


class _LiveTable:
    def __init__(self, survey: Survey, root: str) -> None:
        self._survey = survey
        self._checkpoint = f"{root}/checkpoint"
        self._states = BatchStore(survey.records.sparkSession, f"{root}/published")

    def _restore_state_if_replayed(self, batch_df: DataFrame, batch_id: int) -> None:
        """Consume an already published micro-batch, since Spark commits streaming state only when the batch is read."""
        if self._states.has(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()

    def read(self) -> DataFrame:
        """Read the latest published snapshot."""
        return self._states.last()


class LiveSalaries(_LiveTable):
    """Median and mean salary per wave and level. Streaming state holds one count per wave, level and band."""

    def __init__(
        self, survey: Survey, root: str, bands: Sequence[Band] = q.SALARY_BANDS
    ) -> None:
        super().__init__(survey, root)
        self._bands = bands

    def _publish(self, histogram_df: DataFrame, batch_id: int) -> None:
        self._restore_state_if_replayed(histogram_df, batch_id)
        self._states.write(batch_id, aggregate_level_salaries(histogram_df))

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        salaries_df = with_salary(
            self._survey.silver([q.LEVEL, q.SALARY_BAND]), self._bands
        )
        writer = counts(salaries_df, [WAVE, q.LEVEL, q.SALARY]).writeStream.outputMode(
            "complete"
        )
        with state_settings(self._survey.records.sparkSession):
            return [
                start(writer.foreachBatch(self._publish), self._checkpoint, interval)
            ]


class LiveFieldwork(_LiveTable):
    """Deduplicated delivery counts per wave and submission date, including late and incomplete counts.

    There is no watermark because respondents' clocks are unreliable and no delivery may be dropped. A late
    row updates its date's counts regardless of age, and every delivery stays in the on-disk state store.
    """

    def _add_new_deliveries(self, batch_df: DataFrame, batch_id: int) -> None:
        self._restore_state_if_replayed(batch_df, batch_id)
        group_keys = [WAVE, "submitted_on"]
        flags = {
            "deliveries": F.lit(True),
            "late_count": F.col("late"),
            "short_count": F.col("short"),
        }
        increments_df = batch_df.select(
            *group_keys, *[flag.cast("int").alias(name) for name, flag in flags.items()]
        )
        self._states.accumulate(
            batch_id,
            increments_df,
            group_keys,
            *[F.sum(name).alias(name) for name in flags],
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        deduplicated_df = deliveries(self._survey).dropDuplicates(
            [RESPONSE_ID, RECEIVED_AT]
        )
        writer = deduplicated_df.writeStream.foreachBatch(self._add_new_deliveries)
        with state_settings(self._survey.records.sparkSession, ROCKSDB_STATE_SETTINGS):
            return [start(writer, self._checkpoint, interval)]


class LiveAnswerCounts(_LiveTable):
    """Response counts per wave and answer for one question, using only the latest version of each response.

    Streaming aggregations do not support retractions, so a narrow ledger table tracks the last counted
    version of each response. Each micro-batch applies its ledger changes to the counts as deltas.
    """

    def __init__(self, survey: Survey, root: str, question: str) -> None:
        super().__init__(survey, root)
        self._question = question
        self._ledger = KeyedTable(
            survey.records.sparkSession, f"{root}/ledger", [RESPONSE_ID]
        )

    def count_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Write counts before upserting the ledger, so a replay sees the ledger they were based on."""
        incoming_df = get_latest_records(
            batch_df, [RESPONSE_ID], [RECEIVED_AT]
        ).persist()
        ledger_df = (
            self._ledger.read(near=incoming_df)
            if self._ledger.exists()
            else incoming_df.filter(F.lit(False))
        )
        existing_df = ledger_df.join(
            incoming_df.select(RESPONSE_ID, F.col(RECEIVED_AT).alias("arrived_at")),
            RESPONSE_ID,
        ).persist()
        try:
            is_outdated = F.col(RECEIVED_AT) < F.col("arrived_at")
            group_keys = [WAVE, self._question]
            upserts_df = incoming_df.join(
                existing_df.filter(~is_outdated).select(RESPONSE_ID),
                RESPONSE_ID,
                "left_anti",
            )
            increments_df = upserts_df.select(
                *map(column, group_keys), F.lit(1).alias("n")
            )
            retractions_df = existing_df.filter(is_outdated).select(
                *map(column, group_keys), F.lit(-1).alias("n")
            )
            deltas_df = answered(
                increments_df.unionByName(retractions_df), self._question
            )
            self._states.accumulate(
                batch_id, deltas_df, group_keys, F.sum("n").alias("n")
            )
            self._ledger.put(upserts_df)
        finally:
            existing_df.unpersist()
            incoming_df.unpersist()

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        versions_df = self._survey.silver(
            [self._question], keep=[RESPONSE_ID, RECEIVED_AT]
        )
        return [
            start(
                versions_df.writeStream.foreachBatch(self.count_batch),
                self._checkpoint,
                interval,
            )
        ]

    def read(self) -> DataFrame:
        """Read the latest published counts, excluding groups that retractions have reduced to zero."""
        return super().read().filter(F.col("n") > 0)
