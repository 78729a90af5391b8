"""Test that every query with DuckDB reference SQL returns the same columns, types and rows as the reference."""

from __future__ import annotations

import pytest

from surveywaves.plans.index import discover_queries
from surveywaves.plans.statements import has_statement, statement
from surveywaves.session import run_concurrently
from tests.compare import assert_same_table, run_sql


@pytest.mark.parametrize("name", list(filter(has_statement, discover_queries())))
def test_query_matches_reference_sql(
    spark, name, given_dir, awkward_dir, sparse_dir, empty_dir
):
    def assert_matches_reference(data_dir: str) -> None:
        try:
            result = discover_queries()[name](spark, data_dir).toArrow()
            assert_same_table(result, run_sql(data_dir, statement(name)))
            assert result.num_rows or data_dir in (
                sparse_dir,
                empty_dir,
            ), "the comparison is empty"
        except Exception as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    run_concurrently(
        spark, assert_matches_reference, [given_dir, awkward_dir, sparse_dir, empty_dir]
    )
