"""Queries that align the waves and run data quality checks on the result."""
