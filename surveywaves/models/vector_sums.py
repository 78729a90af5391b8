"""Sum NumPy-computed vectors across the partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_numpy_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect a numeric DataFrame to the driver as one array per column. The caller must bound its size."""
    return [values.to_numpy() for values in df.toArrow().columns]


def sum_vectors(
    df: DataFrame,
    input_col: str,
    batch_fn: Callable[[pa.Array], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply `batch_fn` to each Arrow batch of `input_col` on the executors and sum the resulting vectors.

    Each partition emits a single vector, so neither the shuffle nor the result grows with the row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum((batch_fn(batch.column(0)) for batch in batches), np.zeros(length))
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals[indices]})

    partial_sums = df.select(input_col).mapInArrow(
        sum_partition, "place bigint, total double"
    )
    return np.bincount(
        *collect_numpy_columns(partial_sums.groupBy("place").agg(F.sum("total"))),
        length,
    )
