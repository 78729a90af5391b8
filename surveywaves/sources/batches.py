"""Parquet tables that are written in batches and stay readable if a job fails mid-write.

Each batch is written to its own directory and is committed once Spark writes the `_SUCCESS` marker.
Committed batches are immutable. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveywaves.functions.columns import column
from surveywaves.sources.filesystem import list_completed_folders

BATCH_COLUMN = "batch_no"


class BatchStore:
    """Numbered batches with a common schema: either increments, read together, or snapshots, read by the latest."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._accumulated: list[int] = []

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            int(name.split("=")[1])
            for name in list_completed_folders(
                self._spark, f"{self.path}/{BATCH_COLUMN}=*"
            )
        )

    def has(self, number: int) -> bool:
        """Return whether a batch is committed, without listing the other batches."""
        return bool(
            list_completed_folders(self._spark, f"{self.path}/{BATCH_COLUMN}={number}")
        )

    def write(self, number: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed, so retries are idempotent."""
        if not self.has(number):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={number}")
            self._schema = df.schema

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the `batch_no` column."""
        batch_numbers = self.numbers() if batch_numbers is None else batch_numbers
        if not batch_numbers:
            raise FileNotFoundError(f"no batch has been completed in {self.path}")
        reader = self._spark.read.option("basePath", self.path)
        reader = reader.schema(self._schema) if self._schema else reader
        return reader.parquet(
            *[f"{self.path}/{BATCH_COLUMN}={number}" for number in batch_numbers]
        )

    def last(self) -> DataFrame:
        return self.read(self.numbers()[-1:]).drop(BATCH_COLUMN)

    def accumulate(
        self,
        number: int,
        increments_df: DataFrame,
        keys: Sequence[str],
        *agg_exprs: Column,
    ) -> DataFrame:
        """Aggregate the latest snapshot and `increments_df` by `keys`, then write and return the running totals."""
        if not self.has(number):
            # Only a job's first batch lists the existing batches; later ones use the cached latest batch number.
            latest_batch = self._accumulated or self.numbers()[-1:]
            if latest_batch and latest_batch[0] > number:
                raise ValueError(
                    f"batch {number} comes too late: {self.path} already includes batch {latest_batch[0]}"
                )
            combined_df = (
                self.read(latest_batch).drop(BATCH_COLUMN).unionByName(increments_df)
                if latest_batch
                else increments_df
            )
            self.write(number, combined_df.groupBy(*map(column, keys)).agg(*agg_exprs))
            self._accumulated = [number]
        return self.read([number]).drop(BATCH_COLUMN)
