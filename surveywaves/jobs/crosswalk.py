"""Build and write the column crosswalk for an entire archive of surveys."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from surveywaves.operators.crosswalk import Crosswalk
from surveywaves.session import run_concurrently, materialize
from surveywaves.sources.storage import StoredTable, write_table


class StoredCrosswalk(NamedTuple):
    columns: StoredTable
    complete_questions: StoredTable
    safe_questions: StoredTable


def run_crosswalk(waves_df: DataFrame, root: str) -> StoredCrosswalk:
    """Overwrite three tables under `root`: all columns with their key and status, complete questions and safe questions."""
    base_crosswalk = Crosswalk.materialized(waves_df)
    crosswalk = replace(base_crosswalk, questions=materialize(base_crosswalk.questions))
    tables = {
        "colunas": crosswalk.classified_columns(),
        "perguntas_completas": crosswalk.complete_questions(),
        "perguntas_seguras": crosswalk.safe_questions(),
    }
    return StoredCrosswalk(
        *run_concurrently(
            waves_df.sparkSession,
            lambda name: write_table(tables[name], f"{root}/{name}"),
            tables,
        )
    )
