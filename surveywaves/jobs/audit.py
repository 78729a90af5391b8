"""Audit a single survey's waves before merging to identify the aliases it needs. This job does not merge data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import index_to_label, packed
from surveywaves.jobs.bronze import read_landed_waves
from surveywaves.names import ANSWER, BRONZE_COLUMN, CODE, HEADER, KEY, WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.audit import find_missing_keys
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.crosswalk import INCOMPLETE, Crosswalk
from surveywaves.operators.layout import resolve_layout
from surveywaves.operators.ordering import ORDINAL
from surveywaves.operators.quality import most_common_answer
from surveywaves.session import run_concurrently, create_local_dataframe
from surveywaves.sources.raw import RawWave, read_csv_wave
from surveywaves.sources.storage import Folders, StoredTable, write_table
from surveywaves.spec import Aliases, SurveySpec

_COLUMN_KEYS = [WAVE, "column_no"]


class StoredAudit(NamedTuple):
    columns: StoredTable
    complete_questions: StoredTable
    safe_questions: StoredTable
    lost_questions: StoredTable


def _profile_answers(spark: SparkSession, raw_waves: Sequence[RawWave]) -> DataFrame:
    """Count non-null answers per column. The most common answer is computed only for incomplete columns."""
    matches = resolve_layout(spark, [source.wave for source in raw_waves]).matches

    def unpivot_answers(index: int, source: RawWave) -> DataFrame:
        incomplete_positions = [
            position
            for match in matches
            if match.status == INCOMPLETE
            for position in match.column_nos[index]
        ]
        unpivoted_df = source.rows.select(
            F.posexplode_outer(packed(source.rows.columns)).alias("column_no", ANSWER)
        )
        return answered(unpivoted_df, ANSWER).withColumns(
            {
                WAVE: F.lit(source.wave.label),
                ANSWER: F.when(
                    F.col("column_no").isin(incomplete_positions), F.col(ANSWER)
                ),
            }
        )

    counts_df = counts(
        union_tables(
            [unpivot_answers(index, source) for index, source in enumerate(raw_waves)]
        ),
        [*_COLUMN_KEYS, ANSWER],
    )
    return counts_df.groupBy(_COLUMN_KEYS).agg(
        F.sum("n").alias("answers"), most_common_answer().alias("top_answer")
    )


def _map_columns_to_aliases(
    spark: SparkSession, raw_waves: Sequence[RawWave], aliases: Aliases
) -> DataFrame:
    """Map each aliased column to its lexicographically first alias, ignoring entries whose header is missing."""
    entries = [
        (source.wave.label, source.wave.headers.index(headers[source.wave.label]), name)
        for name, headers in aliases.items()
        for source in raw_waves
        if headers.get(source.wave.label) in source.wave.headers
    ]
    aliases_df = create_local_dataframe(
        spark, entries, f"{WAVE} string, column_no int, name string"
    )
    return aliases_df.groupBy(_COLUMN_KEYS).agg(F.min("name").alias("alias_name"))


def _find_lost_questions(columns_df: DataFrame) -> DataFrame:
    return (
        answered(columns_df, ORDINAL)
        .groupBy(ORDINAL, KEY, "ano_faltante")
        .agg(
            F.sort_array(F.collect_set(WAVE)).alias("anos_presentes"),
            F.sort_array(F.collect_list(F.struct(*_COLUMN_KEYS, HEADER))).alias(
                "colunas_originais"
            ),
        )
    )


def audit_waves(
    spark: SparkSession, raw_waves: Sequence[RawWave], aliases: Aliases, root: str
) -> StoredAudit:
    """Overwrite four tables under `root`: all columns, complete questions, safe questions and lost questions.

    A lost question is missing from exactly one wave (`ano_faltante`). Those missing from the first wave rank first.
    """
    labels = [source.wave.label for source in raw_waves]
    records = [
        (0, index, index, source.wave.header_style, source.wave.headers)
        for index, source in enumerate(raw_waves)
    ]
    schema = "survey_id bigint, wave_id int, wave_no int, header_style string, headers array<string>"
    crosswalk = Crosswalk.materialized(create_local_dataframe(spark, records, schema))
    wave_label = index_to_label(F.col("wave_id"), labels)
    missing_keys_df = find_missing_keys(crosswalk).select(
        KEY,
        index_to_label(F.col("missing_wave_no"), labels).alias("ano_faltante"),
        ORDINAL,
    )
    profile_df = (
        crosswalk.classified_columns()
        .withColumn(WAVE, wave_label)
        .join(missing_keys_df, KEY, "left")
        .join(_map_columns_to_aliases(spark, raw_waves, aliases), _COLUMN_KEYS, "left")
        .join(_profile_answers(spark, raw_waves), _COLUMN_KEYS, "left")
        .fillna({"answers": 0})
        .select(
            *_COLUMN_KEYS,
            HEADER,
            CODE,
            KEY,
            "status",
            "alias_name",
            "ano_faltante",
            ORDINAL,
            "answers",
            "top_answer",
        )
    )
    columns_table = write_table(profile_df, f"{root}/colunas")
    question_dfs = {
        "perguntas_completas": crosswalk.complete_questions().drop("survey_id"),
        "perguntas_seguras": crosswalk.safe_questions().select(
            wave_label.alias(WAVE), KEY, BRONZE_COLUMN, "silver_no"
        ),
        "perguntas_perdidas": _find_lost_questions(columns_table.rows),
    }
    return StoredAudit(
        columns_table,
        *run_concurrently(
            spark,
            lambda name: write_table(question_dfs[name], f"{root}/{name}"),
            question_dfs,
        ),
    )


def audit_csv(spark: SparkSession, spec: SurveySpec, root: str) -> StoredAudit:
    """Audit the waves directly from their CSV folders."""
    raw_waves = run_concurrently(
        spark, lambda folder: read_csv_wave(spark, folder), spec.waves
    )
    return audit_waves(spark, raw_waves, spec.aliases, root)


def audit_run(
    spark: SparkSession,
    run_root: str,
    styles: Mapping[str, str],
    aliases: Aliases,
    root: str,
) -> StoredAudit:
    """Audit the waves from the Bronze tables and column catalog under `run_root`, without reading the raw files."""
    paths = Folders(run_root)
    waves = read_landed_waves(spark, paths, styles)
    raw_waves = [
        RawWave(wave, spark.read.parquet(paths.bronze(wave.label))) for wave in waves
    ]
    return audit_waves(spark, raw_waves, aliases, root)
