"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Most have a DuckDB query of the same name alongside them as an independent reference implementation.
"""
