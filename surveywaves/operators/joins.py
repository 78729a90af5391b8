"""Skew-tolerant lookup join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from surveywaves.functions.columns import column


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per join key, using null-safe equality.

    Use this instead of a window when groups can be large, because a window processes each group in
    a single task. Spark broadcasts `lookup_df` only if it is below the session's broadcast threshold.
    Otherwise the null-safe condition forces a separate shuffle on each side, even directly after a
    `groupBy` on the same keys, which is the plan shape adaptive query execution needs to split a skewed key.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
