"""Write the published analyses for an existing run, using only its Silver and Gold tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from surveywaves.jobs.gold import read_written_marts
from surveywaves.labour.analyses import ANALYSES, Analysis
from surveywaves.session import run_concurrently
from surveywaves.sources.scans import scan_table
from surveywaves.sources.storage import (
    RUN_SUMMARY,
    RunMetric,
    Folders,
    StoredTable,
    write_summary,
    write_table,
)


def run_analyses(
    spark: SparkSession, run: str, waves: Sequence[str], root: str
) -> dict[str, StoredTable]:
    """Overwrite one table per analysis under `root`, then the summary. `waves` lists the run's labels, oldest first.

    If the run skipped a Gold table, analyses that depend on it are also skipped and noted in the summary.
    """
    paths = Folders(run)
    available_marts = read_written_marts(spark, paths)

    def write_analysis(analysis: Analysis) -> tuple[str, StoredTable]:
        source_df = scan_table(
            spark, paths.gold(analysis.mart.name) if analysis.mart else paths.silver
        )
        return analysis.name, write_table(
            analysis.build(source_df, waves), f"{root}/{analysis.name}"
        )

    tables = dict(
        run_concurrently(
            spark,
            write_analysis,
            [
                analysis
                for analysis in ANALYSES
                if analysis.mart in (None, *available_marts)
            ],
        )
    )
    metrics = [
        (
            RunMetric(analysis.name, "linhas", tables[analysis.name].row_count)
            if analysis.name in tables
            else RunMetric(
                analysis.name,
                "linhas",
                None,
                f"skipped: Gold lacks '{analysis.mart.name}'",
            )
        )
        for analysis in ANALYSES
    ]
    write_summary(spark, metrics, f"{root}/{RUN_SUMMARY}")
    return tables
