"""Queries that validate, load and merge uploaded CSV files."""
