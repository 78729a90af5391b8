"""Ingest valid uploaded files and quarantine invalid ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from surveywaves.operators.layout import Layout
from surveywaves.operators.uploads import (
    get_accepted_records,
    get_rejected_files,
    with_status,
)
from surveywaves.session import run_concurrently
from surveywaves.sources.storage import StoredTable, write_table


class IngestedUploads(NamedTuple):
    records: StoredTable
    quarantine: StoredTable


def ingest_uploads(uploads_df: DataFrame, layout: Layout, root: str) -> IngestedUploads:
    """Overwrite two tables under `root`: accepted records in the Silver schema, and rejected files with reasons."""
    validated_df = with_status(uploads_df, layout.waves)
    tables = {
        "records": get_accepted_records(validated_df, layout),
        "quarantine": get_rejected_files(validated_df),
    }
    return IngestedUploads(
        *run_concurrently(
            uploads_df.sparkSession,
            lambda name: write_table(tables[name], f"{root}/{name}"),
            tables,
        )
    )
