"""Data quality checks on Silver and on the data dropped while building it. Each check scans the records once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.numbers import as_number
from surveywaves.functions.text import listed, with_text_key
from surveywaves.names import (
    ANSWER,
    CELLS,
    KEY,
    QUESTION,
    RECEIVED_AT,
    RESPONSE_ID,
    WAVE,
)
from surveywaves.operators.counts import with_total
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.layout import Layout
from surveywaves.operators.survey import Survey
from surveywaves.session import create_local_dataframe, materialize
from surveywaves.spec import Band

# Relative standard deviation for approximate distinct counts; a 5% error is five standard deviations.
DISTINCT_COUNT_ERROR = 0.01


def _iter_lineage_rows(layout: Layout) -> Iterator[tuple]:
    """Yield each raw column with the question it maps to: its own key if safe, else the first alias in sort order."""
    question_by_source: dict[tuple[int, int | None], str] = {}
    for question in [*layout.safe_keys, *sorted(layout.aliases)]:
        for source in enumerate(layout.positions[question]):
            question_by_source.setdefault(source, question)
    for match in layout.matches:
        for index, wave in enumerate(layout.waves):
            for column_no in match.column_nos[index]:
                yield index, wave.label, column_no, match.key, match.status, question_by_source.get(
                    (index, column_no)
                )


def _aggregate_raw_columns(survey: Survey, *metrics: Column) -> DataFrame:
    """Return each declared column's lineage and metrics over its non-empty cells. Metrics are 0 for empty columns."""
    schema = f"wave_index int, {WAVE} string, column_no int, {KEY} string, status string, silver_column string"
    lineage_df = create_local_dataframe(
        survey.records.sparkSession, _iter_lineage_rows(survey.layout), schema
    )
    cells_df = survey.declared.select(
        "wave_index", F.posexplode(CELLS).alias("column_no", ANSWER)
    )
    non_empty_df = cells_df.filter(
        (F.col(ANSWER) != "") & (F.col("column_no") < survey.header_count())
    )
    metrics_df = non_empty_df.groupBy("wave_index", "column_no").agg(
        F.count("*").alias("answers"), *metrics
    )
    return lineage_df.join(metrics_df, ["wave_index", "column_no"], "left").fillna(0)


def build_lineage(survey: Survey) -> DataFrame:
    """Map each raw column to its Silver column and count the answers lost in unmapped columns."""
    answers_lost = (
        F.when(F.col("silver_column").isNull(), F.col("answers"))
        .otherwise(0)
        .alias("answers_lost")
    )
    return _aggregate_raw_columns(survey).select(
        WAVE, "column_no", KEY, "status", "silver_column", "answers", answers_lost
    )


def estimate_distinct_counts(survey: Survey) -> DataFrame:
    """Estimate the number of distinct answers in each raw column. Only fixed-size sketches are shuffled."""
    estimate = F.approx_count_distinct(ANSWER, DISTINCT_COUNT_ERROR).alias(
        "distinct_estimate"
    )
    return _aggregate_raw_columns(survey, estimate).select(
        WAVE, "column_no", "answers", "distinct_estimate"
    )


def compute_wave_coverage(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """List the waves in which each question has at least one answer."""
    questions_df = create_local_dataframe(
        survey.records.sparkSession,
        [(name,) for name in questions],
        f"{QUESTION} string",
    )
    answered_df = survey.answer_counts(
        questions, read_as=lambda answer: answer.isNotNull()
    )
    wave_count = F.count(WAVE)
    return (
        questions_df.join(answered_df, QUESTION, "left")
        .groupBy(QUESTION)
        .agg(
            listed(F.collect_list(WAVE)).alias("anos_presentes"),
            wave_count.cast("int").alias("wave_count"),
            (wave_count == len(survey.layout.waves)).alias("in_all_waves"),
        )
    )


def compute_label_coverage(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """List each answer label with its count and the waves in which it occurs, using exact matching."""
    return (
        survey.answer_counts(questions)
        .groupBy(QUESTION, ANSWER)
        .agg(
            F.sum("n").alias("n"),
            listed(F.collect_list(WAVE)).alias("anos_presentes"),
            (F.count("*") == len(survey.layout.waves)).alias("in_all_waves"),
        )
    )


def most_common_answer() -> Column:
    """Aggregate answer counts to the most frequent non-null answer, breaking ties by the smallest value."""
    return F.min(F.when(F.col(ANSWER).isNotNull(), F.struct(-F.col("n"), ANSWER)))[
        ANSWER
    ]


def find_spelling_variants(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """Find answers that share a normalized key, with the most frequent spelling as their `standard`."""
    counts_df = (
        survey.answer_counts(questions)
        .groupBy(QUESTION, ANSWER)
        .agg(F.sum("n").alias("n"))
    )
    keyed_df = materialize(
        with_text_key(counts_df, ANSWER, "answer_key").select(
            QUESTION, ANSWER, "answer_key", "n"
        )
    )
    groups_df = keyed_df.groupBy(QUESTION, "answer_key").agg(
        F.count("*").alias("spellings"), most_common_answer().alias("standard")
    )
    variant_groups_df = groups_df.filter(
        (F.col("answer_key") != "") & (F.col("spellings") > 1)
    ).drop("spellings")
    return join_lookup(keyed_df, variant_groups_df, [QUESTION, "answer_key"])


def count_invalid_answers(
    survey: Survey,
    band_question: str,
    bands: Sequence[Band],
    flag_questions: Sequence[str],
) -> DataFrame:
    """Count the answers that Gold silently misinterprets: unknown bands, and flags other than 0 and 1."""
    answer = F.col(ANSWER)
    problem = (
        F.when(
            F.col(QUESTION) == band_question,
            F.when(~answer.isin([band.label for band in bands]), "unknown_band"),
        )
        .when(as_number(answer).isNull(), "not_a_number")
        .when(~as_number(answer).isin(0.0, 1.0), "out_of_range")
    )
    validated_df = survey.answer_counts([band_question, *flag_questions]).select(
        WAVE, QUESTION, ANSWER, problem.alias("problem"), "n"
    )
    return validated_df.filter(F.col("problem").isNotNull())


def profile_questions(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """Profile each question per wave: row and answer counts, cardinality, maximum length and most frequent answer."""
    non_null_count = F.when(F.col(ANSWER).isNotNull(), F.col("n")).otherwise(0)
    return (
        survey.answer_counts(questions, with_nulls=True)
        .groupBy(WAVE, QUESTION)
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(non_null_count).alias("answers"),
            F.count(ANSWER).alias("distinct_answers"),
            F.max(F.length(ANSWER)).alias("max_length"),
            most_common_answer().alias("top_answer"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def tabulate_incomplete_questions(survey: Survey) -> DataFrame:
    """Tabulate the questions missing from some waves, for each wave in which they occur exactly once."""
    layout = survey.layout.of_incomplete_keys()
    totals_df = with_total(
        Survey(survey.records, layout).answer_counts(layout.questions),
        "n",
        [QUESTION, WAVE],
        "total",
    )
    return totals_df.select(
        QUESTION, WAVE, ANSWER, "n", (F.col("n") / F.col("total")).alias("fraction")
    )


def build_answer_array(survey: Survey, questions: Sequence[str]) -> Column:
    """Build an array of a record's answers to `questions`, using an empty string for missing answers."""
    return F.transform(
        survey.column_nos(questions),
        lambda column_no: F.coalesce(F.get(CELLS, column_no), F.lit("")),
    )


def hash_answer_array(answers: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(answers), 256))


def find_duplicate_responses(survey: Survey, questions: Sequence[str]) -> DataFrame:
    """Summarize each group of two or more records in the same wave with identical answers to `questions`.

    Records are grouped by the SHA-256 digest of their answers, so the answers themselves are never shuffled.
    """
    digests_df = survey.declared.withColumn(
        "answers", build_answer_array(survey, questions)
    ).select(
        WAVE,
        hash_answer_array(F.col("answers")).alias("digest"),
        F.size(F.array_remove("answers", "")).alias("answered"),
        RESPONSE_ID,
        RECEIVED_AT,
    )
    group_cols = [WAVE, "digest", "answered"]
    responses_df = digests_df.groupBy(*group_cols, RESPONSE_ID).agg(
        F.count("*").alias("n"), F.min(RECEIVED_AT).alias(RECEIVED_AT)
    )
    groups_df = responses_df.groupBy(*group_cols).agg(
        F.min(RESPONSE_ID).alias("first_response_id"),
        F.min_by(RECEIVED_AT, RESPONSE_ID).alias("first_received_at"),
        F.sum("n").alias("row_count"),
        F.count("*").alias("response_count"),
    )
    return groups_df.filter(F.col("row_count") > 1).select(
        "first_response_id",
        "first_received_at",
        WAVE,
        "row_count",
        "response_count",
        "answered",
    )
