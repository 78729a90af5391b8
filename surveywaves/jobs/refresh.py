"""Incrementally refresh the salary-by-role table without re-reading earlier responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.times import utc_date
from surveywaves.labour import questions as q
from surveywaves.labour.marts import (
    SALARY_BY_ROLE,
    aggregate_median_salaries,
    with_salary,
)
from surveywaves.names import RECEIVED_AT
from surveywaves.operators.counts import counts
from surveywaves.operators.survey import Survey
from surveywaves.sources.batches import BatchStore
from surveywaves.spec import Band


class RoleSalaryRefresh:
    """Maintain median salaries incrementally. Medians are not additive, so the state is counts by role and salary.

    The state includes roles still below the minimum group size. Every published snapshot is retained.
    """

    def __init__(
        self, spark: SparkSession, root: str, bands: Sequence[Band] = q.SALARY_BANDS
    ) -> None:
        self.published = BatchStore(spark, f"{root}/published")
        self._histograms = BatchStore(spark, f"{root}/histograms")
        self._bands = bands

    def apply(self, batch_id: int, silver_df: DataFrame) -> None:
        """Merge a batch of Silver rows and publish the table. Batch IDs must increase; replays are idempotent."""
        keys = [q.ROLE, q.SALARY]
        batch_counts_df = counts(with_salary(silver_df, self._bands), keys)
        histogram_df = self._histograms.accumulate(
            batch_id, batch_counts_df, keys, F.sum("n").alias("n")
        )
        self.published.write(
            batch_id, aggregate_median_salaries(histogram_df, q.ROLE, q.MIN_GROUP_SIZE)
        )

    def apply_by_year(self, survey: Survey) -> None:
        """Apply one batch per UTC year of `received_at`, using the year as the batch ID.

        Each batch uses a range filter on `received_at`, so the scan skips files from other years. Publishes an
        empty table if the survey has no records or no role question.
        """
        silver_df = survey.silver([q.ROLE, q.SALARY_BAND], keep=[RECEIVED_AT])
        received_at = F.col(RECEIVED_AT)
        silver_df = silver_df.filter(
            F.lit(SALARY_BY_ROLE.can_be_built_from(survey.layout.questions))
        )
        years = silver_df.agg(
            F.sort_array(F.collect_set(F.year(utc_date(received_at))))
        ).first()[0]
        for year in years or [0]:
            start, end = (
                F.expr(f"make_timestamp({year + offset}, 1, 1, 0, 0, 0, 'UTC')")
                for offset in (0, 1)
            )
            self.apply(
                year, silver_df.filter((received_at >= start) & (received_at < end))
            )
