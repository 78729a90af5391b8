"""Helpers for header-derived column names and for literals in column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a typed array or map literal in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def label_to_index(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of `label` in `labels`, or null if it is not found."""
    return F.try_element_at(
        typed_literal(
            {name: index for index, name in enumerate(labels)}, "map<string,int>"
        ),
        label,
    )


def index_to_label(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index. Inverse of `label_to_index`."""
    return F.get(typed_literal(list(labels), "array<string>"), index)


def packed(names: Sequence[str], template: str = "{}") -> Column:
    """Combine string columns into an array, applying a SQL `template` such as `length({})` to each."""
    elements = [template.format(name) for name in map(quoted, names)]
    placeholder = template.format("''")
    return F.expr(
        f"array({', '.join(elements)})"
        if elements
        else f"array_repeat({placeholder}, 0)"
    )


def count_non_null(names: Sequence[str]) -> Column:
    """Count the non-null values per row across the given columns."""
    return F.size(F.array_remove(packed(names, "{} IS NULL"), True))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, wrapping it in a generator so that filter pushdown cannot re-evaluate it."""
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(column(name))))
