"""Distributed minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Concentration steps (Rousseeuw and Van Driessen, 1999) start from each group's median. Each step is one aggregation: it
sums the points' moments in narrow distance bands, and a group's innermost bands determine its next mean and
covariance. A group's points are never collected into one task. The identity matrix is added to every covariance, as in
the regularised estimator of Boudt et al. (2020), so scale the coordinates such that a difference of 1 is negligible.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.llm.arrays import flat
from surveywaves.llm.frames import stored
from surveywaves.operators.joins import join_lookup

_BANDS_PER_DOUBLING = 16
_MEDIAN_STEPS_PER_UNIT = 8
_REWEIGHTED_SHARE = 0.975


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty approximation of `(X / dof) ** (1 / 3)`, where X is chi-square distributed."""
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))


def chi_square_quantile(probability: float, dof: int) -> float:
    return dof * _cube_root_of_chi_square(dof).inv_cdf(probability) ** 3


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the correction for the variance lost by truncating Gaussian data to its central `support_fraction`."""
    cutoff = chi_square_quantile(support_fraction, dimensions) / (dimensions + 2)
    return support_fraction / _cube_root_of_chi_square(dimensions + 2).cdf(
        cutoff ** (1 / 3)
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance computed from the `point`, `centre` and `precision` columns."""
    terms = (
        f"{1 + (i != j)} * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}]) * precision[{i * dimensions + j}]"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def _init_from_medians(points: DataFrame, dimensions: int) -> DataFrame:
    """Initialise each group with identity precision and coordinate-wise medians approximated from a histogram."""
    coordinates = points.select("group", F.posexplode("point").alias("axis", "value"))
    binned_value = (
        F.rint(F.col("value") * _MEDIAN_STEPS_PER_UNIT) / _MEDIAN_STEPS_PER_UNIT
    ).alias("value")
    axis_window = Window.partitionBy("group", "axis")
    in_upper_half = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    histogram = (
        coordinates.groupBy("group", "axis", binned_value).count().repartition("group")
    )
    centre = F.array(
        *(F.min(F.when(F.col("axis") == i, F.col("value"))) for i in range(dimensions))
    )
    medians = (
        histogram.withColumn("upper", in_upper_half)
        .filter("upper")
        .groupBy("group")
        .agg(centre.alias("centre"))
    )
    initial_columns = {
        "precision": F.lit(np.eye(dimensions).ravel().tolist()),
        "log_determinant": F.lit(math.inf),
    }
    return medians.withColumns(initial_columns)


def _estimate_from_moments(
    moments: Column, dimensions: int, consistency_factor: float
) -> Column:
    """Compute `centre`, `precision` and `log_determinant` from the first and second raw moments."""

    def estimate_batch(batch: pa.Array) -> pa.Array:
        means, second_moments = np.split(
            flat(batch).reshape(len(batch), -1), [dimensions], axis=1
        )
        rows, columns = np.triu_indices(dimensions)
        scatter = np.empty((len(batch), dimensions, dimensions))
        scatter[:, rows, columns] = scatter[:, columns, rows] = (
            second_moments - means[:, rows] * means[:, columns]
        )
        covariance = consistency_factor * scatter + np.eye(dimensions)
        precision = np.linalg.inv(covariance).reshape(len(batch), -1)
        fields = [
            means.tolist(),
            precision.tolist(),
            np.linalg.slogdet(covariance).logabsdet,
        ]
        return pa.StructArray.from_arrays(
            fields, ["centre", "precision", "log_determinant"]
        )

    return F.arrow_udf(
        estimate_batch,
        "centre array<double>, precision array<double>, log_determinant double",
    )(moments)


def _bands(points: DataFrame, estimates: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate the point count `n` and moment `sums` by group and `band` of distance from the group's estimate."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    moments = [
        *(f"point[{i}]" for i in range(dimensions)),
        *(f"point[{i}] * point[{j}]" for i, j in pairs),
    ]
    sums = F.expr(f"array({', '.join(f'sum({moment})' for moment in moments)})").alias(
        "sums"
    )
    band = F.floor(
        _BANDS_PER_DOUBLING * F.log2(1 + squared_distance(dimensions))
    ).alias("band")
    with_estimates = join_lookup(points, estimates, ["group"])
    return with_estimates.groupBy("group", "log_determinant", band).agg(
        F.count("*").alias("n"), sums
    )


def _central_band_weights(support_fraction: float) -> Column:
    """Return band weights that cover exactly `support_fraction` of each group's points, innermost bands first."""
    group_window = Window.partitionBy("group")
    n_remaining = (
        support_fraction * F.sum("n").over(group_window)
        - F.sum("n").over(group_window.orderBy("band"))
        + F.col("n")
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), n_remaining / F.col("n")))


def _refit(
    bands: DataFrame, weight: Column, dimensions: int, support_fraction: float
) -> DataFrame:
    """Refit each group from its weighted bands, assumed to cover the central `support_fraction` of Gaussian data."""
    n_moments = dimensions * (dimensions + 3) // 2
    means = F.expr(
        f"array({', '.join(f'sum(weight * sums[{k}]) / sum(weight * n)' for k in range(n_moments))})"
    )
    group_stats = (
        bands.withColumn("weight", weight)
        .groupBy("group")
        .agg(
            F.sum("n").alias("n_points"),
            F.max("log_determinant").alias("before"),
            means.alias("means"),
        )
    )
    estimates = group_stats.withColumn(
        "fit",
        _estimate_from_moments(
            F.col("means"),
            dimensions,
            _consistency_factor(support_fraction, dimensions),
        ),
    )
    gain = (F.col("before") - F.col("fit.log_determinant")).alias("gain")
    return stored(estimates.select("group", "n_points", "fit.*", gain), "covariances")


def fit_robust_covariance(
    points: DataFrame,
    dimensions: int,
    support_fraction: float = 0.6,
    tolerance: float = 0.003,
    max_steps: int = 30,
) -> DataFrame:
    """Fit (`group`, `point`) rows and return `group`, `n_points`, `centre` and the row-major `precision` matrix.

    The estimate tolerates an outlier fraction of up to 1 - `support_fraction`. Iteration stops after `max_steps` or
    once no group's log determinant decreases by more than `tolerance`. A final reweighting step includes all inliers
    to improve accuracy. Each step rescans `points`, so it should be materialized first.
    """
    estimates = stored(_init_from_medians(points, dimensions), "medians")
    for _ in range(max_steps):
        estimates = _refit(
            _bands(points, estimates, dimensions),
            _central_band_weights(support_fraction),
            dimensions,
            support_fraction,
        )
        if estimates.filter(F.col("gain") > tolerance).isEmpty():
            break
    max_inlier_band = _BANDS_PER_DOUBLING * math.log2(
        1 + chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    )
    weight = F.when(F.col("band") <= max_inlier_band, 1.0).otherwise(
        _central_band_weights(support_fraction)
    )
    reweighted = _refit(
        _bands(points, estimates, dimensions), weight, dimensions, _REWEIGHTED_SHARE
    )
    return reweighted.select("group", "n_points", "centre", "precision")
