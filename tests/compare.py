"""Compare Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from surveywaves.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds and normalize string types, nullability and metadata."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.int64()
        return (
            pa.string()
            if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
            else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.equals(
        expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_equal = (
                math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                )
                if both_floats
                else actual_value == expected_value
            )
            assert (
                is_equal
            ), f"{actual.slice(row_index, 1).to_pylist()} is not {expected.slice(row_index, 1).to_pylist()}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql))


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))
