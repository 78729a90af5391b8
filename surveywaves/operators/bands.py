"""Exact statistics for banded answers, such as salary ranges.

Banded columns have low cardinality, so partial aggregation reduces a group of any size to a
histogram with one row per band before the shuffle. Histograms are additive across batches and
subtotals, and every window in this module runs over histogram rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.joins import join_lookup


def _with_cumulative_counts(
    histogram: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's total (`_size`) and cumulative (`_through`) counts of non-null values."""
    window = Window.partitionBy(*map(column, by)).orderBy(column(value_col))
    non_null_count = F.sum(
        F.when(column(value_col).isNotNull(), F.col("n")).otherwise(0)
    )
    return histogram.withColumns(
        {
            "_through": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_size": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(F.when(F.col("_through") >= position, column(value_col)))


def _median(value_col: str) -> Column:
    return _value_at(value_col, F.col("_size") / 2)


def summarise_histogram(
    histogram: DataFrame, by: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate a histogram (`by`, `value_col`, `n`) into `row_count`, `value_count`, `mediana` and `media`.

    Uses the lower median, which is always a band value: 10, 20, 30, 40 yields 20. `n` may be a sum
    of weights. `extra_aggs` are evaluated over the histogram rows in the same aggregation.
    """
    return (
        _with_cumulative_counts(histogram, by, value_col)
        .groupBy(*map(column, by))
        .agg(
            F.sum("n").alias("row_count"),
            F.max("_size").alias("value_count"),
            _median(value_col).alias("mediana"),
            F.try_divide(F.sum(column(value_col) * F.col("n")), F.max("_size")).alias(
                "media"
            ),
            *extra_aggs,
        )
    )


def compute_band_stats(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the `summarise_histogram` statistics for each group of rows."""
    return summarise_histogram(counts(df, [*by, value_col]), by, value_col)


def compute_weighted_band_stats(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str
) -> DataFrame:
    """Compute the weighted `mediana` and `media` over each group's `n` rows with a non-null value and weight.

    `effective_n` is the effective sample size: that of an equally precise unweighted sample (Kish, 1965).
    """
    histogram = (
        answered(df, value_col, weight)
        .groupBy(*map(column, [*by, value_col]))
        .agg(
            F.sum(weight).alias("n"),
            F.count("*").alias("rows"),
            F.sum(F.pow(weight, 2)).alias("squares"),
        )
    )
    effective_n = (F.pow(F.sum("n"), 2) / F.sum("squares")).alias("effective_n")
    stats = summarise_histogram(
        histogram, by, value_col, F.sum("rows").alias("n"), effective_n
    )
    return stats.select(*map(column, by), "n", "effective_n", "mediana", "media")


def compute_band_cube(
    df: DataFrame, dimensions: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `summarise_histogram` statistics for every subset of the dimensions.

    `grouped_by` has a 1 for each dimension in the subset and a 0 for each rolled-up dimension. Subtotals
    are computed from the finest-grained histogram rather than from the input rows.
    """
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    cols = {name: column(name) for name in (*dimensions, value_col)}
    grouped_by = F.concat(
        *[(1 - F.grouping(cols[name])).cast("string") for name in dimensions]
    )
    histogram = (
        counts(df, list(cols))
        .groupingSets(
            [[cols[name] for name in (*subset, value_col)] for subset in subsets],
            *cols.values(),
        )
        .agg(grouped_by.alias("grouped_by"), F.sum("n").alias("n"))
    )
    return summarise_histogram(histogram, ["grouped_by", *dimensions], value_col)


def with_percentile_rank(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the rows with a non-null value, adding `peer_count`, `peer_median` and `standing` within each group.

    `standing` is the percentile rank: the fraction of peers with a lower value plus half the fraction tied.
    """
    non_null_rows = answered(df, value_col)
    ranks = _with_cumulative_counts(
        counts(non_null_rows, [*by, value_col]), by, value_col
    ).select(
        *map(column, [*by, value_col]),
        F.col("_size").alias("peer_count"),
        _median(value_col)
        .over(Window.partitionBy(*map(column, by)))
        .alias("peer_median"),
        ((F.col("_through") - F.col("n") / 2) / F.col("_size")).alias("standing"),
    )
    return join_lookup(non_null_rows, ranks, [*by, value_col])


def compute_median_interval(
    df: DataFrame, by: Sequence[str], value_col: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each group's `n`, `mediana` and the median's bootstrap confidence interval (`ci_low`, `ci_high`).

    The interval is computed analytically, without resampling. The median of n draws with replacement is
    the value at a random quantile that follows the beta distribution of the middle order statistic of
    n uniform draws. That distribution is approximately normal for about 30 or more values.
    """
    size = F.col("_size")
    centre = F.ceil(size / 2) / (size + 1)
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(
        centre * (1 - centre) / (size + 2)
    )
    return (
        _with_cumulative_counts(
            counts(answered(df, value_col), [*by, value_col]), by, value_col
        )
        .groupBy(*map(column, by))
        .agg(
            F.max(size).alias("n"),
            _median(value_col).alias("mediana"),
            _value_at(value_col, (centre - margin) * size).alias("ci_low"),
            _value_at(value_col, F.least(centre + margin, F.lit(1.0)) * size).alias(
                "ci_high"
            ),
        )
    )


def compute_rank_correlation(
    df: DataFrame, by: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's `rho` for two banded columns over the `n` rows that have both; null if either is constant."""

    def centred_rank(col_name: str) -> Column:
        """Return twice the value's midrank offset from the group's mean rank: rows below minus rows above."""
        window = Window.partitionBy(*map(column, by))
        return F.sum("n").over(window.orderBy(column(col_name))) - F.sum("n").over(
            window.orderBy(column(col_name).desc())
        )

    def sum_products(left_col: str, right_col: str) -> Column:
        return F.sum(F.col("n").cast("double") * F.col(left_col) * F.col(right_col))

    rho = F.try_divide(
        sum_products("_x", "_y"),
        F.sqrt(sum_products("_x", "_x") * sum_products("_y", "_y")),
    )
    return (
        counts(answered(df, x_col, y_col), [*by, x_col, y_col])
        .withColumns({"_x": centred_rank(x_col), "_y": centred_rank(y_col)})
        .groupBy(*map(column, by))
        .agg(F.sum("n").alias("n"), rho.alias("rho"))
    )
