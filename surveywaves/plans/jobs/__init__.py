"""Queries that run a batch job in a new scratch directory and return its output."""
