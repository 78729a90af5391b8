"""Queries that analyse pay, adoption and fieldwork."""
