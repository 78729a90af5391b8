"""Fit a log-normal distribution to interval-censored (banded) answers."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, label_to_index
from surveywaves.operators.counts import answered
from surveywaves.session import shipped
from surveywaves.spec import Band

# With fewer non-empty bands the likelihood may have no maximum.
MIN_BANDS = 3
# Sentinel for the log of an unbounded limit; unlike infinity, it can be multiplied by a zero density.
_PSEUDO_INFINITY = 1e100
_UNDERFLOW_Z_SCORE = 35
_MAX_STEPS, _TOLERANCE = 200, 1e-11


def _log_density(score: np.ndarray | float) -> np.ndarray | float:
    return -(score**2 + math.log(2 * math.pi)) / 2


def _log_survival(score: float) -> float:
    """Return the standard normal log survival function, using an asymptotic series where it would underflow."""
    if score < _UNDERFLOW_Z_SCORE:
        return math.log(math.erfc(score / math.sqrt(2)) / 2)
    return _log_density(score) + math.log(
        np.polyval([105, -15, 3, -1, 1], score**-2) / score
    )


def _log_probabilities(z_scores: np.ndarray) -> np.ndarray:
    """Return each z-score interval's log-probability, using the nearer tail to avoid catastrophic cancellation."""
    reflected = np.where(
        z_scores.sum(axis=1, keepdims=True) < 0, -z_scores[:, ::-1], z_scores
    )
    log_sf_lower, log_sf_upper = (
        np.array(list(map(_log_survival, limit))) for limit in reflected.T
    )
    return log_sf_lower + np.log(-np.expm1(log_sf_upper - log_sf_lower))


def _newton_step(
    shares: np.ndarray, design: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute the Newton step for the log-likelihood. The axes of `design` are band, limit and parameter."""
    z = design @ params
    z_grads = [-1, 1] * np.exp(_log_density(z) - _log_probabilities(z)[:, None])
    gradients = np.einsum("bl,bli->bi", z_grads, design)
    neg_hessian = (
        np.einsum("b,bl,bli,blj->ij", shares, z_grads * z, design, design)
        + gradients.T * shares @ gradients
    )
    return np.linalg.solve(neg_hessian, shares @ gradients)


@shipped
def _fit(sizes: np.ndarray, limits: np.ndarray) -> tuple[float, float]:
    """Fit the median and sigma by Newton's method in (mean / sigma, 1 / sigma), where the log-likelihood is concave."""
    shares = sizes[sizes > 0] / sizes.sum()
    limits = limits[sizes > 0]
    design = np.stack([-np.ones_like(limits), limits], axis=-1)

    def log_likelihood(params: np.ndarray) -> float:
        return (
            shares @ _log_probabilities(design @ params) if params[1] > 0 else -math.inf
        )

    finite_limits = limits[np.abs(limits) < _PSEUDO_INFINITY]
    params = np.array([finite_limits.mean(), 1]) / finite_limits.std()
    for _ in range(_MAX_STEPS):
        step = _newton_step(shares, design, params)
        while log_likelihood(params + step) < log_likelihood(params) - _TOLERANCE:
            step /= 2
        params += step
        if np.abs(step).max() < _TOLERANCE * np.abs(params).max():
            break
    return float(np.exp(params[0] / params[1])), 1 / params[1]


def fit_log_normal(
    df: DataFrame,
    by: Sequence[str],
    answer_col: str,
    bands: Sequence[Band],
    min_size: int,
) -> DataFrame:
    """Return each group's banded answer count `n` and its maximum-likelihood `fitted_median` and `sigma`.

    Unlike the median band, the fitted median reflects changes smaller than a band's width. Each group is
    aggregated to one count per band and fitted on an executor.
    """
    log_floors = [
        math.log(band.floor) if band.floor > 0 else -_PSEUDO_INFINITY for band in bands
    ]
    limits = np.column_stack(
        [
            log_floors,
            [math.log(band.top) if band.top else _PSEUDO_INFINITY for band in bands],
        ]
    )

    @F.pandas_udf("fitted_median double, sigma double")
    def fit_udf(histograms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit(sizes, limits) for sizes in histograms],
            columns=["fitted_median", "sigma"],
        )

    sizes = F.array(*[F.count_if(F.col("_band") == i) for i in range(len(bands))]).cast(
        "array<bigint>"
    )
    groups = (
        answered(
            df.withColumn(
                "_band",
                label_to_index(column(answer_col), [band.label for band in bands]),
            ),
            "_band",
        )
        .groupBy(*map(column, by))
        .agg(F.count("*").alias("n"), sizes.alias("_sizes"))
        .where(
            (F.col("n") >= min_size)
            & (F.size(F.array_remove("_sizes", 0)) >= MIN_BANDS)
        )
    )
    return groups.withColumn("_fit", fit_udf("_sizes")).select(
        *map(column, by), "n", "_fit.*"
    )
