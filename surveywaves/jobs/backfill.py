"""Backfill an existing run after its aliases have been corrected, without reading the raw files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from surveywaves.jobs.bronze import read_landed_waves, open_bronze
from surveywaves.jobs.gold import publish_gold, run_gold, read_written_marts
from surveywaves.jobs.silver import write_silver
from surveywaves.labour.questions import SALARY_BANDS
from surveywaves.operators.layout import resolve_layout
from surveywaves.sources.filesystem import list_completed_folders
from surveywaves.sources.storage import Folders, StoredTable
from surveywaves.spec import Aliases, Band


def backfill_aliases(
    spark: SparkSession,
    root: str,
    styles: Mapping[str, str],
    aliases: Aliases,
    namespace: str,
    bands: Sequence[Band] = SALARY_BANDS,
) -> StoredTable:
    """Rebuild Silver from Bronze with the corrected `aliases`, then rebuild any Gold tables they could affect.

    An invalid alias fails the job before any write. Bronze is read-only and each step overwrites its own output,
    so the job is safe to rerun after an interruption. Gold tables that depend only on safe questions are not rebuilt.
    """
    paths = Folders(root)
    layout = resolve_layout(spark, read_landed_waves(spark, paths, styles), aliases)
    existing_marts = (
        read_written_marts(spark, paths)
        if list_completed_folders(spark, paths.gold_summary)
        else []
    )
    silver = write_silver(
        spark, open_bronze(spark, paths, layout.labels), layout, paths
    )
    run_gold(
        spark,
        paths.silver,
        root,
        bands,
        [mart for mart in existing_marts if set(mart.reads) <= set(layout.safe_keys)],
    )
    publish_gold(spark, root, namespace)
    return silver
