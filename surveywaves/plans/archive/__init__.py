"""Queries that reconcile and audit the headers of a survey archive."""
