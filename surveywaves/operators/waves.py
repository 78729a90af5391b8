"""Compare a metric with its value in the previous wave."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, label_to_index
from surveywaves.names import WAVE


def with_previous(
    df: DataFrame, value_col: str, group_cols: Sequence[str], waves: Sequence[str]
) -> DataFrame:
    """Add `previous_<value_col>` to a DataFrame with at most one row per group and wave.

    Labels such as `2025-2026` are not numeric, so `waves` defines their order. If the immediately preceding
    wave has no row for the group, the result is null; there is no fallback to an older wave.
    """
    previous_wave_window = (
        Window.partitionBy(*map(column, group_cols))
        .orderBy(label_to_index(F.col(WAVE), waves))
        .rangeBetween(-1, -1)
    )
    return df.withColumn(
        f"previous_{value_col}", F.max(column(value_col)).over(previous_wave_window)
    )


def with_growth(
    df: DataFrame, value_col: str, group_cols: Sequence[str], waves: Sequence[str]
) -> DataFrame:
    """Add `previous_<value_col>` and `change_pct`, the percentage change from the previous wave."""
    previous_value = column(f"previous_{value_col}")
    change_pct = F.try_divide(
        100.0 * (column(value_col) - previous_value), previous_value
    )
    return with_previous(df, value_col, group_cols, waves).withColumn(
        "change_pct", change_pct
    )
