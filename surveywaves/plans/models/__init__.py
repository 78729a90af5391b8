"""Queries that weight the responses or fit a model to them."""
