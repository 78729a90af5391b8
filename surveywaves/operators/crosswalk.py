"""Match columns across a survey's waves using a key derived from the question text.

The operators take `waves` with one row per wave (`survey_id`, `wave_id`, `wave_no`, `header_style`,
`headers`) and reconcile any number of surveys at once, each across its own waves. Codes are retained
but never used as join keys, because questionnaires reuse them for other questions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.headers import (
    bronze_column_name,
    header_code,
    header_fits,
    header_text,
)
from surveywaves.functions.text import listed, with_text_key
from surveywaves.names import BRONZE_COLUMN, CODE, HEADER, KEY, TEXT
from surveywaves.operators.joins import join_lookup
from surveywaves.session import materialize

# A key is safe if it appears exactly once in every wave, ambiguous if it appears in every wave and is
# duplicated in at least one, and incomplete if it is missing from any wave. The empty key is blank.
SAFE = "safe"
AMBIGUOUS = "ambiguous"
INCOMPLETE = "incomplete"
BLANK = "blank"

SURVEY_KEY = ("survey_id", KEY)


def explode_headers(waves: DataFrame) -> DataFrame:
    """Return one row per header with its zero-based `column_no`. Null headers become empty strings."""
    exploded = waves.select(
        "*", F.posexplode("headers").alias("column_no", HEADER)
    ).drop("headers")
    return exploded.withColumn(HEADER, F.coalesce(HEADER, F.lit("")))


def parse_headers(columns: DataFrame) -> DataFrame:
    """Add each header's code and text, and whether it matches its wave's header style (`fits`)."""
    header = F.col(HEADER)
    style = F.col("header_style")
    return columns.withColumns(
        {
            CODE: header_code(header, style),
            TEXT: header_text(header, style),
            "fits": header_fits(header, style),
        }
    )


def with_keys(columns: DataFrame) -> DataFrame:
    """Add each header's code and question key to source columns."""
    return with_text_key(parse_headers(columns), TEXT, KEY).drop(
        TEXT, "fits", "header_style"
    )


def build_keyed_columns(waves: DataFrame) -> DataFrame:
    return with_keys(explode_headers(waves))


def classify_key(
    waves_with_key: Column, column_count: Column, wave_count: Column
) -> Column:
    """Classify a key by the number of waves and columns it appears in."""
    return (
        F.when(F.col(KEY) == "", BLANK)
        .when(waves_with_key < wave_count, INCOMPLETE)
        .when(column_count > wave_count, AMBIGUOUS)
        .otherwise(SAFE)
    )


def summarise_wordings(waves: DataFrame) -> DataFrame:
    """List each distinct question text with its key, its column count and the number of texts sharing the key."""
    texts = (
        parse_headers(explode_headers(waves))
        .groupBy(TEXT)
        .agg(F.count("*").alias("column_count"))
    )
    keyed_texts = materialize(
        with_text_key(texts, TEXT, KEY).select(TEXT, KEY, "column_count")
    )
    return join_lookup(
        keyed_texts,
        keyed_texts.groupBy(KEY).agg(F.count("*").alias("spellings")),
        [KEY],
    )


def summarise_surveys(waves: DataFrame) -> DataFrame:
    """Return each survey's `wave_count`, `first_wave_no` and the XORs of its wave ids and wave numbers."""
    return waves.groupBy("survey_id").agg(
        F.count("*").cast("int").alias("wave_count"),
        F.min("wave_no").alias("first_wave_no"),
        F.bit_xor("wave_id").alias("all_wave_ids"),
        F.bit_xor("wave_no").alias("all_wave_nos"),
    )


def _classify_questions(waves: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per survey and key with its `status`, `waves_with_key` and `column_count`.

    If the key is missing from exactly one wave, `missing_wave_id` and `missing_wave_no` identify that wave.
    They are the XOR of all waves with the waves that have the key, which avoids cross-joining keys and waves.
    """
    per_wave = columns.groupBy(*SURVEY_KEY, "wave_id", "wave_no").agg(
        F.count("*").alias("n"), F.min("column_no").alias("column_no")
    )
    per_key = per_wave.groupBy(*SURVEY_KEY).agg(
        F.count("*").alias("waves_with_key"),
        F.sum("n").alias("column_count"),
        F.min_by("column_no", "wave_no").alias("first_column_no"),
        F.bit_xor("wave_id").alias("wave_ids"),
        F.bit_xor("wave_no").alias("wave_nos"),
    )
    waves_with_key = F.col("waves_with_key")
    wave_count = F.col("wave_count")
    missing_from_one_wave = (F.col(KEY) != "") & (waves_with_key == wave_count - 1)
    derived_cols = {
        "status": classify_key(waves_with_key, F.col("column_count"), wave_count),
        "missing_wave_id": F.when(
            missing_from_one_wave, F.expr("wave_ids ^ all_wave_ids")
        ),
        "missing_wave_no": F.when(
            missing_from_one_wave, F.expr("wave_nos ^ all_wave_nos")
        ),
    }
    questions = join_lookup(
        per_key, summarise_surveys(waves), ["survey_id"]
    ).withColumns(derived_cols)
    return questions.drop("wave_ids", "wave_nos", "all_wave_ids", "all_wave_nos")


@dataclass(frozen=True)
class Crosswalk:
    """Waves, keyed columns and classified questions for a set of surveys."""

    waves: DataFrame
    columns: DataFrame
    questions: DataFrame

    @classmethod
    def of(cls, waves: DataFrame) -> Crosswalk:
        columns = build_keyed_columns(waves)
        return cls(waves, columns, _classify_questions(waves, columns))

    @classmethod
    def materialized(cls, waves: DataFrame) -> Crosswalk:
        """Build a crosswalk with eagerly materialized keyed columns, for queries that read them more than once."""
        columns = materialize(build_keyed_columns(waves))
        return cls(waves, columns, _classify_questions(waves, columns))

    def classified_columns(self) -> DataFrame:
        """Return every column with the `status` of its key."""
        classified = join_lookup(
            self.columns, self.questions.select(*SURVEY_KEY, "status"), SURVEY_KEY
        )
        return classified.select(
            "survey_id", "wave_id", "column_no", HEADER, CODE, KEY, "status"
        )

    def complete_questions(self) -> DataFrame:
        """List the keys present in every wave of their survey."""
        complete = self.questions.filter(F.col("status").isin(SAFE, AMBIGUOUS))
        return complete.select(*SURVEY_KEY, "wave_count", "column_count")

    def ambiguous_columns(self) -> DataFrame:
        """Return the columns with ambiguous keys, along with their survey's `wave_count`."""
        ambiguous = self.questions.filter(F.col("status") == AMBIGUOUS)
        return join_lookup(
            self.columns, ambiguous.select(*SURVEY_KEY, "wave_count"), SURVEY_KEY
        )

    def ambiguous_questions(self) -> DataFrame:
        """List the waves and column positions in which each ambiguous key is duplicated."""
        return (
            self.ambiguous_columns()
            .groupBy("survey_id", "wave_id", KEY)
            .agg(
                F.count("*").cast("int").alias("ocorrencias"),
                listed(F.collect_list("column_no")).alias("column_nos"),
            )
            .filter(F.col("ocorrencias") > 1)
        )

    def safe_questions(self) -> DataFrame:
        """Return the merge plan: each safe key's Bronze column in every wave, and its position in Silver.

        A survey has no more safe keys than its first wave has headers, which bounds the window partition size.
        """
        first_wave_order = Window.partitionBy("survey_id").orderBy("first_column_no")
        safe_keys = self.questions.filter(F.col("status") == SAFE)
        silver_positions = safe_keys.select(
            *SURVEY_KEY, F.row_number().over(first_wave_order).alias("silver_no")
        )
        return join_lookup(self.columns, silver_positions, SURVEY_KEY).select(
            "survey_id",
            "wave_id",
            KEY,
            bronze_column_name(F.col("column_no")).alias(BRONZE_COLUMN),
            "silver_no",
        )

    def summary(self) -> DataFrame:
        """Count each survey's waves and columns, and its keys by category."""
        status = F.col("status")
        survey_sizes = self.waves.groupBy("survey_id").agg(
            F.count("*").cast("int").alias("wave_count"),
            F.sum(F.size("headers")).alias("column_count"),
        )
        key_counts = self.questions.groupBy("survey_id").agg(
            F.count_if(status != BLANK).alias("key_count"),
            F.count_if(status.isin(SAFE, AMBIGUOUS)).alias("complete_count"),
            F.count_if(status == AMBIGUOUS).alias("ambiguous_count"),
            F.count_if(status == SAFE).alias("safe_count"),
            F.count("missing_wave_id").alias("candidate_count"),
        )
        return survey_sizes.join(key_counts, "survey_id", "left").fillna(0)
