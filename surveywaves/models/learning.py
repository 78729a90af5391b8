"""Shared ML utilities: the holdout split and a logistic regression that handles insufficient training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import typed_literal

HELD_OUT = "held_out"
# Much coarser than the floating-point error caused by summation order, so results are reproducible.
PROBABILITY_DECIMALS = 4


def is_held_out(identifier: Column) -> Column:
    """Flag every fifth ID for the holdout set. Holdout rows are scored but excluded from training."""
    return (identifier % 5 == 0).alias(HELD_OUT)


def filter_training_rows(df: DataFrame, label_col: str) -> DataFrame:
    return df.filter(~F.col(HELD_OUT) & F.col(label_col).isNotNull())


def get_ridge_params(penalty: float, training_count: int) -> dict:
    """Return linear estimator params. `penalty` is relative to the summed loss, so it weakens as the data grows."""
    return {
        "regParam": penalty / training_count,
        "standardization": False,
        "maxIter": 20,
        "tol": 1e-4,
    }


def _dot(vector: Column, weights: list[float]) -> Column:
    """Compute the dot product of a sparse or dense vector and literal weights, so executors do not need the model."""
    vector_struct = F.unwrap_udt(vector)
    weight_array = typed_literal(weights, "array<double>")
    indices = F.coalesce(
        vector_struct["indices"], F.sequence(F.lit(0), F.lit(len(weights) - 1))
    )
    products = F.zip_with(
        indices,
        vector_struct["values"],
        lambda index, value: F.get(weight_array, index) * value,
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def with_probability(
    df: DataFrame, label_col: str, training_count: int, penalty: float
) -> DataFrame:
    """Fit a logistic regression on the training rows' `features` and add the `probability` that `label_col` is true.

    If there are no training rows, every probability is 0.5.
    """
    if not training_count:
        return df.withColumn("probability", F.lit(0.5))
    estimator = LogisticRegression(
        labelCol="_label", **get_ridge_params(penalty, training_count)
    )
    model = estimator.fit(
        filter_training_rows(df, label_col).select(
            "features", F.col(label_col).cast("double").alias("_label")
        )
    )
    margin = (
        _dot(F.col("features"), model.coefficients.toArray().tolist()) + model.intercept
    )
    return df.withColumn(
        "probability", F.round(1 / (1 + F.exp(-margin)), PROBABILITY_DECIMALS)
    )
