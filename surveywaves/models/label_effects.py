"""Ridge regression of a numeric target on answer labels, solved from label co-occurrence counts.

Spark's exact solver supports at most 4,096 features, and high-cardinality factors such as role exceed that. The normal
equations are stored as a DataFrame and solved by conjugate gradient with one join per iteration. Only per-factor
aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, typed_literal, index_to_label, packed
from surveywaves.names import ANSWER, QUESTION
from surveywaves.operators.counts import answered
from surveywaves.operators.joins import join_lookup
from surveywaves.session import create_local_dataframe, materialize

INTERCEPT = "intercept"

_SCHEMA = f"{QUESTION} string, {ANSWER} string, n bigint, effect double"
_TERM_KEYS = ["factor", "answer"]
_PAIR_TYPE = "struct<factor:int,answer:string,other_factor:int,other_answer:string>"
_MAX_STEPS, _RELATIVE_RESIDUAL = 1_000, 1e-11


def _build_terms(
    cells: DataFrame, factors: Sequence[str], mean: float, min_count: int
) -> DataFrame:
    """Return labels with at least `min_count` rows, with their row count `n` and summed deviation from the mean."""
    return (
        cells.select(F.posexplode(packed(factors)).alias(*_TERM_KEYS), "n", "total")
        .groupBy(_TERM_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("total") - F.col("n") * mean).alias("residual"),
        )
        .filter(F.col("answer").isNotNull() & (F.col("n") >= min_count))
    )


def _count_cooccurrences(
    cells: DataFrame, terms: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Count co-occurrences (`together`) for each ordered pair of terms from different factors."""
    labels = [(F.lit(i), column(name)) for i, name in enumerate(factors)]
    pair_expr = F.inline(
        F.array(
            *[
                F.struct(*left, *right).cast(_PAIR_TYPE)
                for left, right in permutations(labels, 2)
            ]
        )
    )
    other_keys = [f"other_{name}" for name in _TERM_KEYS]
    pairs = (
        cells.select(pair_expr, "n")
        .groupBy(*_TERM_KEYS, *other_keys)
        .agg(F.sum("n").alias("together"))
    )
    for join_keys in (_TERM_KEYS, other_keys):
        pairs = join_lookup(
            pairs, terms.select(_TERM_KEYS).toDF(*join_keys), join_keys, "left_semi"
        )
    return pairs


def _with_matrix_product(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `product`: the co-occurrence matrix, with `diagonal` on its diagonal, times the `direction` vector."""
    off_diagonal_df = pairs.join(
        state.select(*_TERM_KEYS, "direction"), _TERM_KEYS
    ).selectExpr(
        "other_factor AS factor",
        "other_answer AS answer",
        "together * direction AS product",
    )
    diagonal_df = state.withColumn("product", F.col("diagonal") * F.col("direction"))
    sums = [
        F.sum(name).alias(name)
        for name in diagonal_df.columns
        if name not in _TERM_KEYS
    ]
    return (
        diagonal_df.unionByName(off_diagonal_df, allowMissingColumns=True)
        .groupBy(_TERM_KEYS)
        .agg(*sums)
    )


def _apply_preconditioner(
    state: DataFrame, factor_count: int, row_count: int
) -> tuple[Column, float]:
    """Apply a block Jacobi preconditioner with one block per factor.

    Return the preconditioned residual and its dot product with the residual.
    """
    scaled_residual = F.col("residual") / F.col("diagonal")
    shrinkage = F.col("n") / F.col("diagonal")
    weighted_sum = F.sum(shrinkage * F.col("residual"))
    shift = weighted_sum / (row_count - F.sum(shrinkage * F.col("n")))
    by_factor = (
        state.groupBy("factor")
        .agg(shift, F.sum(scaled_residual * F.col("residual")) + shift * weighted_sum)
        .collect()
    )
    shifts = {factor: factor_shift for factor, factor_shift, _ in by_factor}
    shift_lookup = typed_literal(
        [shifts.get(factor, 0.0) for factor in range(factor_count)], "array<double>"
    )
    return scaled_residual + shrinkage * shift_lookup[F.col("factor")], sum(
        error for _, _, error in by_factor
    )


def _solve_conjugate_gradient(
    terms: DataFrame,
    pairs: DataFrame,
    factor_count: int,
    row_count: int,
    penalty: float,
) -> DataFrame:
    """Solve for each term's `effect`. Centring the features removes the unpenalised intercept from the system."""
    n, direction = F.col("n"), F.col("direction")
    state = terms.withColumns(
        {
            "diagonal": n + penalty * row_count,
            "effect": F.lit(0.0),
            "direction": F.lit(0.0),
        }
    )
    errors: list[float] = []
    for _ in range(_MAX_STEPS):
        preconditioned, error = _apply_preconditioner(state, factor_count, row_count)
        if error <= _RELATIVE_RESIDUAL**2 * (errors[0] if errors else 0):
            return state
        next_state = state.withColumn(
            "direction",
            preconditioned + direction * (error / errors[-1] if errors else 0),
        )
        state = materialize(_with_matrix_product(next_state, pairs))
        centre, curvature = state.agg(
            F.sum(n * direction) / row_count, F.sum(direction * F.col("product"))
        ).first()
        step_size = error / (curvature - row_count * centre**2)
        residual = F.col("residual") - step_size * (F.col("product") - n * centre)
        state = state.withColumns(
            {"effect": F.col("effect") + step_size * direction, "residual": residual}
        )
        errors.append(error)
    raise ArithmeticError("the regression did not converge")


def fit_ridge_effects(
    df: DataFrame,
    factors: Sequence[str],
    target: Column,
    min_count: int,
    penalty: float,
) -> DataFrame:
    """Model `target` as an intercept plus one `effect` per label that occurs in at least `min_count` rows.

    The fit minimises the mean squared error plus the positive `penalty` times the sum of the squared effects.
    The input is scanned once.
    """
    spark = df.sparkSession
    cells = materialize(
        answered(df.withColumn("_target", target), "_target")
        .groupBy(*map(column, factors))
        .agg(F.count("*").alias("n"), F.sum("_target").alias("total"))
    )
    row_count, mean = cells.agg(F.sum("n"), F.sum("total") / F.sum("n")).first()
    if not row_count:
        return create_local_dataframe(spark, [], _SCHEMA)

    terms = materialize(_build_terms(cells, factors, mean, min_count))
    fitted = _solve_conjugate_gradient(
        terms,
        materialize(_count_cooccurrences(cells, terms, factors)),
        len(factors),
        row_count,
        penalty,
    )
    mean_effect = (
        fitted.agg(F.sum(F.col("n") * F.col("effect")) / row_count).first()[0] or 0.0
    )
    intercept = create_local_dataframe(
        spark, [(INTERCEPT, INTERCEPT, row_count, mean - mean_effect)], _SCHEMA
    )
    return intercept.union(
        fitted.select(index_to_label(F.col("factor"), factors), "answer", "n", "effect")
    )
