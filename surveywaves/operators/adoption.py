"""Adoption rates for boolean options, whose answers are encoded as `1`, `0.0`, `True` and so on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.functions.numbers import as_flag, as_number, rate_percent
from surveywaves.names import ANSWER, CELLS, QUESTION, WAVE
from surveywaves.operators.counts import count_non_null
from surveywaves.operators.survey import Survey
from surveywaves.operators.waves import with_previous


def compute_adoption(
    df: DataFrame, flag: str, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return each group's sum of numeric answers (`usa`), non-null answer count and adoption rate.

    Non-numeric answers still count towards `respondentes_bloco` and so lower `pct_adocao`.
    If set, `weight_col` holds the number of respondents each row represents.
    """
    return _with_rate(
        df.groupBy(*map(column, by)).agg(*_build_adoption_aggregates(flag, weight_col))
    )


def compute_multi_adoption(
    df: DataFrame, flags: Sequence[str], name_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return the `compute_adoption` metrics for several flags in one scan, each with its own denominator."""
    totals = [
        F.struct(F.lit(flag), *_build_adoption_aggregates(flag, weight_col))
        for flag in flags
    ]
    rows = F.array(*totals).cast(
        f"array<struct<{name_col}:string,usa:double,respondentes_bloco:bigint>>"
    )
    return _with_rate(df.agg(rows.alias("flags")).select(F.inline("flags")))


def _build_adoption_aggregates(
    flag: str, weight_col: str | None
) -> tuple[Column, Column]:
    numeric_value = as_number(column(flag))
    total = F.sum(numeric_value * column(weight_col) if weight_col else numeric_value)
    return total.alias("usa"), count_non_null(column(flag), weight_col).alias(
        "respondentes_bloco"
    )


def _with_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "pct_adocao", rate_percent(F.col("usa"), F.col("respondentes_bloco"))
    )


def filter_flag_questions(flag_counts: DataFrame) -> DataFrame:
    """Return the questions where over half the answers are 0 or 1, given counts of answers parsed with `as_flag`."""
    valid_count = F.sum(F.when(F.col(ANSWER).isNotNull(), F.col("n")))
    questions = flag_counts.groupBy(QUESTION).agg(
        (2 * valid_count > F.sum("n")).alias("is_flag")
    )
    return questions.filter("is_flag").select(QUESTION)


def find_flag_questions(survey: Survey) -> list[str]:
    """Return the survey's boolean options in ascending order. One row per question is collected to the driver."""
    flags = filter_flag_questions(
        survey.answer_counts(survey.layout.questions, read_as=as_flag)
    )
    return sorted(row[QUESTION] for row in flags.collect())


def encode_selected_options(survey: Survey, flags: Sequence[str]) -> DataFrame:
    """Encode each current response as a bit string (`ticks`) with one digit per flag: 1 if selected, otherwise 0."""

    def is_selected(column_no: Column) -> Column:
        answer = F.get(CELLS, column_no)
        return F.when(answer.contains("1"), as_number(answer) == 1)

    digits = (
        F.transform(survey.column_nos(flags), is_selected)
        .cast("array<int>")
        .cast("array<string>")
    )
    return survey.current_values(
        F.array_join(digits, "", null_replacement="0").alias("ticks")
    )


def compute_option_trend(survey: Survey) -> DataFrame:
    """Return each option's adoption rate per wave, with its standard error and change from the previous wave."""
    flag, rate = F.col(ANSWER), F.col("rate")
    wave_counts = (
        survey.answer_counts(survey.layout.questions, read_as=as_flag)
        .groupBy(QUESTION, WAVE)
        .agg(
            F.sum("n").alias("answers"),
            F.sum(F.when(flag, F.col("n")).otherwise(0)).alias("yes_count"),
            F.sum(F.when(flag.isNotNull(), F.col("n"))).alias("usable"),
        )
    )
    window = Window.partitionBy(QUESTION)
    rates = (
        wave_counts.withColumn(
            "is_flag", 2 * F.sum("usable").over(window) > F.sum("answers").over(window)
        )
        .filter("is_flag")
        .withColumn("rate", F.col("yes_count") / F.col("answers"))
    )
    return with_previous(rates, "rate", [QUESTION], survey.layout.labels).select(
        QUESTION,
        WAVE,
        "answers",
        "yes_count",
        "rate",
        F.sqrt(rate * (1 - rate) / F.col("answers")).alias("std_error"),
        (rate - F.col("previous_rate")).alias("rate_change"),
    )
