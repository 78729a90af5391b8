"""Append a wave to an existing survey without rereading the raw files of previous waves."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from surveywaves.jobs.bronze import read_landed_headers, write_catalog
from surveywaves.jobs.silver import collect_silver_metrics, union_waves
from surveywaves.names import QUESTION, WAVE
from surveywaves.operators.alignment import align_wave
from surveywaves.operators.layout import Layout, resolve_layout
from surveywaves.session import run_concurrently, create_local_dataframe
from surveywaves.sources.filesystem import list_completed_folders
from surveywaves.sources.raw import RawWave
from surveywaves.sources.storage import (
    Folders,
    StoredTable,
    read_non_null_counts,
    open_table,
    write_summary,
    write_table,
)
from surveywaves.spec import Aliases, Wave

REPORT_SCHEMA = (
    f"{QUESTION} string, outcome string, answers_before bigint, answers_after bigint"
)


def _is_silver_up_to_date(spark: SparkSession, paths: Folders, layout: Layout) -> bool:
    """Check whether the last Silver write completed and its columns match the layout."""
    is_complete = bool(list_completed_folders(spark, paths.silver))
    return is_complete and spark.read.parquet(paths.silver).columns == [
        *layout.questions,
        WAVE,
    ]


def _count_bronze_answers(
    spark: SparkSession, paths: Folders, layout: Layout
) -> Counter[str]:
    """Count non-null answers per question across the layout's waves, using the Bronze Parquet footers."""

    def count_wave_answers(index: int) -> Counter[str]:
        source_cols = {
            name: f"c{positions[index]}"
            for name, positions in layout.positions.items()
            if positions[index] is not None
        }
        answer_counts = read_non_null_counts(
            spark, paths.bronze(layout.labels[index]), list(source_cols.values())
        )
        return Counter(dict(zip(source_cols, answer_counts)))

    return sum(
        run_concurrently(spark, count_wave_answers, range(len(layout.waves))), Counter()
    )


def _classify_question(question: str, layout: Layout) -> str:
    if question in layout.positions:
        return "kept"
    return (
        "dropped_ambiguous" if question in layout.complete_keys else "dropped_missing"
    )


def append_wave(
    spark: SparkSession,
    new_wave: RawWave,
    previous_styles: Mapping[str, str],
    aliases: Aliases,
    root: str,
) -> DataFrame:
    """Append `new_wave` under `root`. `previous_styles` maps the previous waves' labels to header styles, oldest first.

    If the Silver schema is unchanged, only the new rows are written, so changing an alias for a previous
    wave requires a full run. Otherwise Silver is rebuilt from Bronze. Appending the same wave again overwrites it.
    Return the `outcome` and the before/after answer counts for each question in the previous waves.
    The counts come from Parquet footers, so an append-only run does not scan data from previous waves.
    """
    paths, label = Folders(root), new_wave.wave.label
    headers = read_landed_headers(spark, paths)
    if set(headers) - {label} != set(previous_styles):
        raise ValueError(
            f"{root} holds the waves {sorted(headers)}, not {sorted(previous_styles)}"
        )
    previous_waves = [
        Wave(name, style, headers[name]) for name, style in previous_styles.items()
    ]
    old_layout = resolve_layout(spark, previous_waves, aliases)
    new_layout = resolve_layout(spark, [*previous_waves, new_wave.wave], aliases)

    def write_or_open_bronze(name: str) -> tuple[str, StoredTable]:
        path = paths.bronze(name)
        return name, (
            write_table(new_wave.rows, path, large=True)
            if name == label
            else open_table(spark, path, large=True)
        )

    bronze = dict(run_concurrently(spark, write_or_open_bronze, new_layout.labels))
    # The catalog is updated before Silver, so a wave missing from the catalog has no rows in Silver yet.
    can_append = label not in headers and _is_silver_up_to_date(
        spark, paths, old_layout
    )
    write_catalog(spark, new_layout.waves, paths)

    if can_append and new_layout.questions == old_layout.questions:
        silver = write_table(
            align_wave(bronze[label].rows, new_layout, label), paths.silver, "append"
        )
    else:
        silver = write_table(union_waves(bronze, new_layout), paths.silver)
    write_summary(
        spark, collect_silver_metrics(bronze, new_layout, silver), paths.silver_summary
    )

    counts_before = _count_bronze_answers(spark, paths, old_layout)
    counts_after = dict(
        zip(
            new_layout.questions,
            read_non_null_counts(spark, paths.silver, new_layout.questions),
        )
    )
    report_rows = [
        (
            name,
            _classify_question(name, new_layout),
            counts_before[name],
            counts_after.get(name),
        )
        for name in old_layout.questions
    ]
    return create_local_dataframe(spark, report_rows, REPORT_SCHEMA)
