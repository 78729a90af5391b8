"""Deduplicate records, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, quoted
from surveywaves.operators.joins import join_lookup
from surveywaves.session import new_scratch_path
from surveywaves.sources.storage import write_table

MAX_VERSIONS = 1_000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` values for each key.

    Partial aggregation reduces each task's rows to one per key before the shuffle, so heavily
    duplicated records do not cause shuffle skew.
    """
    row_struct = F.expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    latest_row = F.max_by(row_struct, F.struct(*map(column, order_by))).alias("_row")
    return (
        df.groupBy(*map(column, keys))
        .agg(latest_row)
        .select(*map(column, keys), "_row.*")
    )


def deduplicate_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `get_latest_records` only to keys with more than `MAX_VERSIONS` rows, to prevent skew in later shuffles.

    Detecting hot keys reads only the key columns, and rows with other keys pass through without being sorted.
    """
    hot_keys_df = (
        df.groupBy(*map(column, keys))
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > MAX_VERSIONS)
    )
    if hot_keys_df.isEmpty():
        return df
    # Write the hot keys to a table so that Spark knows their size and can broadcast them instead of shuffling `df`.
    hot_keys_df = write_table(
        hot_keys_df.drop("_rows"), new_scratch_path(df.sparkSession, "crowded")
    ).rows
    deduplicated_df = get_latest_records(
        join_lookup(df, hot_keys_df, keys, "left_semi"), keys, order_by
    )
    return join_lookup(df, hot_keys_df, keys, "left_anti").unionByName(deduplicated_df)
