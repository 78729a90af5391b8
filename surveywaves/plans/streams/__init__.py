"""Queries that run a streaming job over all available input and return its final table."""
