"""Audit questions dropped by exact key matching. Results are advisory; no columns are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.headers import parent_code
from surveywaves.functions.text import jaccard, distinct_words, listed
from surveywaves.names import CODE, HEADER, KEY
from surveywaves.operators.crosswalk import INCOMPLETE, SURVEY_KEY, Crosswalk
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.ordering import ORDINAL
from surveywaves.session import materialize


def find_missing_keys(crosswalk: Crosswalk) -> DataFrame:
    """Return the keys missing from exactly one wave, ranked within each survey.

    Keys missing from the first wave rank first, as its conventions differ most. Every such key appears
    in one of the survey's first two header records, which bounds the window partition size.
    """
    rank_window = Window.partitionBy("survey_id").orderBy(
        F.col("missing_wave_no") != F.col("first_wave_no"), KEY
    )
    missing_keys = crosswalk.questions.filter(F.col("missing_wave_no").isNotNull())
    return missing_keys.select(
        *SURVEY_KEY, "missing_wave_no", F.row_number().over(rank_window).alias(ORDINAL)
    )


def lost_questions(crosswalk: Crosswalk) -> DataFrame:
    """Return the missing keys with their headers in the other waves. Often these questions were just reworded."""
    missing_keys = find_missing_keys(crosswalk)
    source_columns = (
        join_lookup(crosswalk.columns, missing_keys, SURVEY_KEY)
        .groupBy(*missing_keys.columns)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("wave_no", "column_no", HEADER))
            ).alias("columns")
        )
    )
    headers = F.transform(
        "columns", lambda source: F.concat_ws(":", source["wave_no"], source[HEADER])
    )
    return source_columns.select(
        *SURVEY_KEY,
        "missing_wave_no",
        listed(F.array_distinct("columns.wave_no")).alias("waves_present"),
        F.array_join(headers, " | ").alias("colunas_originais"),
        ORDINAL,
    )


def suggest_aliases(crosswalk: Crosswalk, top_k: int = 3) -> DataFrame:
    """Suggest each missing key's `top_k` matches by Jaccard similarity among columns unique to the wave lacking it.

    Keys are joined on wave and shared word, so the work per wave is bounded by the
    length of a header record regardless of the number of waves.
    """
    incomplete = materialize(crosswalk.questions.filter(F.col("status") == INCOMPLETE))
    words = distinct_words(F.col(KEY))
    missing_keys = incomplete.filter(F.col("missing_wave_id").isNotNull()).select(
        *SURVEY_KEY,
        F.col("missing_wave_id").alias("wave_id"),
        words.alias("words"),
        F.size(words).alias("size"),
    )
    unmatched = incomplete.filter(F.col("waves_with_key") == 1).select(*SURVEY_KEY)
    candidates = join_lookup(
        crosswalk.columns, unmatched, SURVEY_KEY, "left_semi"
    ).select(
        "wave_id",
        "column_no",
        HEADER,
        words.alias("words"),
        F.size(words).alias("candidate_size"),
    )

    def explode_words(df: DataFrame) -> DataFrame:
        return df.withColumn("word", F.explode("words")).drop("words")

    scored = (
        explode_words(missing_keys)
        .join(explode_words(candidates), ["wave_id", "word"])
        .groupBy(*SURVEY_KEY, "wave_id", "column_no", HEADER)
        .agg(
            jaccard(F.count("*"), F.max("size"), F.max("candidate_size")).alias(
                "similarity"
            )
        )
    )
    rank_window = Window.partitionBy(*SURVEY_KEY).orderBy(
        F.desc("similarity"), "column_no"
    )
    ranked = scored.withColumn(ORDINAL, F.row_number().over(rank_window)).filter(
        F.col(ORDINAL) <= top_k
    )
    return ranked.select(
        *SURVEY_KEY, ORDINAL, "wave_id", "column_no", HEADER, "similarity"
    )


def qualify_by_parent(crosswalk: Crosswalk) -> DataFrame:
    """Add the parent question's key to each ambiguous column.

    A duplicate option such as "other" is `recoverable` if every wave has it exactly once under that parent.
    """
    parents = crosswalk.columns.groupBy("wave_id", CODE).agg(
        F.min_by(KEY, "column_no").alias("parent_key")
    )
    options = crosswalk.ambiguous_columns().withColumn(CODE, parent_code(F.col(CODE)))
    qualified = materialize(
        join_lookup(options, parents, ["wave_id", CODE], "left").drop(CODE, HEADER)
    )

    join_keys = [*SURVEY_KEY, "parent_key"]
    wave_count = F.max("wave_count")
    once_per_wave = (F.count("*") == wave_count) & (
        F.count_distinct("wave_id") == wave_count
    )
    has_parent = F.coalesce(F.col("parent_key") != "", F.lit(False))
    recoverability = qualified.groupBy(*join_keys).agg(
        (has_parent & once_per_wave).alias("recoverable")
    )
    return join_lookup(qualified, recoverability, join_keys).select(
        "survey_id", "wave_id", "column_no", KEY, "parent_key", "recoverable"
    )
