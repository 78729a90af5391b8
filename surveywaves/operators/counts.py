"""Counts and percentage shares by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, packed, quoted
from surveywaves.functions.numbers import exact_percent
from surveywaves.operators.joins import join_lookup
from surveywaves.session import materialize


def answered(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names))


def count_non_null(value: Column, weight: str | None = None) -> Column:
    """Count the rows where `value` is not null, or sum their `weight` column if one is given."""
    return (
        F.coalesce(F.sum(F.when(value.isNotNull(), column(weight))), F.lit(0))
        if weight
        else F.count(value)
    )


def counts(df: DataFrame, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """Count rows per group as `n`, optionally weighted by `weight`. Null keys form their own group."""
    return df.groupBy(*map(column, by)).agg(count_non_null(F.lit(1), weight).alias("n"))


def count_by_groupings(
    df: DataFrame, groupings: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Compute `counts` for several grouping sets in one scan of `df`, writing only the aggregates to shared storage."""
    if not groupings:
        return []
    cols = {name: column(name) for by in groupings for name in by}

    def grouping_id(by: Sequence[str]) -> int:
        """Compute Spark's grouping id: one bit set per excluded column, with the last column as the lowest bit."""
        return sum(2**bit for bit, name in enumerate(reversed(cols)) if name not in by)

    grouping_sets = {grouping_id(by): [cols[name] for name in by] for by in groupings}
    grouped = df.groupingSets(list(grouping_sets.values()), *cols.values())
    group_counts = materialize(
        grouped.agg(F.grouping_id().alias("_grouping"), F.count("*").alias("n"))
    )
    return [
        group_counts.filter(F.col("_grouping") == grouping_id(by)).select(
            *map(column, by), "n"
        )
        for by in groupings
    ]


def compute_column_sizes(df: DataFrame) -> DataFrame:
    """Return each string column's `column_no`, `row_count`, non-null count (`answers`) and total length (`chars`)."""
    lengths = df.select(packed(df.columns, "length({})").alias("lengths"))
    # The array is never empty, but an inner explode would evaluate it a second time just to check that.
    cells = lengths.select(F.posexplode_outer("lengths").alias("column_no", "length"))
    return cells.groupBy("column_no").agg(
        F.count("*").alias("row_count"),
        F.count("length").alias("answers"),
        F.sum("length").alias("chars"),
    )


def with_total(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over the row's group, or over the whole table if `by` is empty."""
    totals = df.groupBy(*map(column, by)).agg(
        F.sum(column(value_col)).alias(output_col)
    )
    return (
        join_lookup(df, totals, by)
        if by
        else df.withColumn(output_col, totals.scalar())
    )


def with_share(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str = "percentual"
) -> DataFrame:
    """Add each count as a percentage of its group total, rounded to one decimal place."""
    share = exact_percent(column(value_col), F.col("_total"))
    return (
        with_total(df, value_col, by, "_total")
        .withColumn(output_col, share)
        .drop("_total")
    )
