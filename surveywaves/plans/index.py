"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "archive",
    "silver",
    "gold",
    "analyses",
    "models",
    "uploads",
    "jobs",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each area's `queries` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
