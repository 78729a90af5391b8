"""Column expressions composed of Spark's built-in functions."""
