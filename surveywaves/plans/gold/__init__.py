"""Queries for the Gold tables and their reports."""
