"""Global sorting, row numbering and ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, typed_literal, label_to_index
from surveywaves.operators.joins import join_lookup
from surveywaves.session import materialize, get_partition_count

ORDINAL = "ordem"


def ascending(name: str) -> Column:
    return column(name).asc_nulls_last()


def descending(name: str) -> Column:
    return column(name).desc_nulls_last()


def order_by_labels(name: str, labels: Sequence[str]) -> Column:
    """Return a sort expression that follows the order of `labels`, with unlisted labels tied for last."""
    return label_to_index(column(name), labels).asc_nulls_last()


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str = ORDINAL
) -> DataFrame:
    """Sort `df` and prepend a 1-based row number column. `order_by` must not produce ties.

    Rows are numbered within each range partition; only the partition sizes are collected, to compute offsets.
    """
    partition_id = F.spark_partition_id()
    # monotonically_increasing_id stores the partition ID in the upper bits and the row index in the lower 33 bits.
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("bigint"), 33
    )
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns({"_part": partition_id, "_place": row_index})
    )
    num_partitions = get_partition_count(indexed_df)
    partition_sizes = (
        dict(indexed_df.groupBy("_part").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=1,
        )
    )
    row_number = F.get(typed_literal(offsets, "array<bigint>"), "_part") + F.col(
        "_place"
    )
    return indexed_df.select(
        row_number.cast("int").alias(output_col), *map(column, df.columns)
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows in sort order, with row numbers."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(ORDINAL), "*")
    )


def with_dense_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a dense rank by descending `value_col`, starting at 1. Null values get a null rank."""
    distinct_df = (
        df.select(column(value_col)).filter(column(value_col).isNotNull()).distinct()
    )
    return join_lookup(
        df,
        with_row_number(distinct_df, [descending(value_col)], output_col),
        [value_col],
        "left",
    )
