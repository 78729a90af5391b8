"""Cross-tabulate many questions against a few breakdowns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, index_to_label, label_to_index, packed
from surveywaves.functions.numbers import as_flag
from surveywaves.functions.text import with_text_key
from surveywaves.names import ANSWER, CELLS, QUESTION, WAVE
from surveywaves.operators.adoption import filter_flag_questions
from surveywaves.operators.bands import summarise_histogram
from surveywaves.operators.counts import answered, with_total
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.survey import Survey
from surveywaves.session import materialize

# A quartile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 40_000


def _find_closed_question_candidates(survey: Survey, max_labels: int) -> list[str]:
    """Return the questions whose answers hash to at most `max_labels` buckets, without shuffling answer text."""
    num_buckets = F.lit(16 * max_labels)
    bucket_counts = survey.answer_counts(
        survey.layout.questions,
        read_as=lambda answer: F.pmod(F.hash(answer), num_buckets),
    )
    candidates = (
        bucket_counts.groupBy(QUESTION)
        .agg((F.count_distinct(ANSWER) <= max_labels).alias("few"))
        .filter("few")
    )
    return sorted(row[QUESTION] for row in candidates.collect())


def build_banner_tables(
    survey: Survey, banners: Sequence[str], max_labels: int = 100
) -> DataFrame:
    """Cross-tabulate every closed question (at most `max_labels` distinct answers) against each banner question.

    `base` counts the records with that banner answer and any answer to the question. The first scan excludes
    high-cardinality columns such as tokens and free text; the second counts the rest by all banners at once.
    """
    by = [survey.answer(banner).alias(banner) for banner in banners]
    answer_counts = materialize(
        survey.answer_counts(_find_closed_question_candidates(survey, max_labels), by)
    )
    cardinality = answer_counts.groupBy(QUESTION).agg(
        F.count_distinct(ANSWER).alias("labels")
    )
    closed_counts = join_lookup(
        answer_counts,
        cardinality.filter(F.col("labels") <= max_labels),
        [QUESTION],
        "left_semi",
    )
    crosstab = (
        closed_counts.select(
            WAVE,
            QUESTION,
            ANSWER,
            "n",
            F.posexplode(packed(banners)).alias("banner", "banner_answer"),
        )
        .withColumn("banner", index_to_label(F.col("banner"), banners))
        .filter(
            F.col("banner_answer").isNotNull() & (F.col("banner") != F.col(QUESTION))
        )
        .groupBy(WAVE, QUESTION, ANSWER, "banner", "banner_answer")
        .agg(F.sum("n").alias("n"))
    )
    return crosstab.withColumn(
        "base",
        F.sum("n").over(Window.partitionBy(WAVE, QUESTION, "banner", "banner_answer")),
    )


def count_listed_options(survey: Survey, question: str) -> DataFrame:
    """Count the options listed in a comma-separated answer, per wave.

    `base` counts the records that list any option. `confirmed` counts those that also tick the safe
    question with the option's key, and is null if there is no such question.
    """
    safe_keys = survey.layout.safe_keys
    option = F.col("option_key")
    normalised = with_text_key(
        survey.declared.withColumn("list", survey.answer(question)),
        "list",
        "list",
        spared=",",
    )
    options = F.array_remove(F.array_distinct(F.split("list", " ?, ?")), "")
    option_flag = F.get(
        CELLS, F.get(survey.column_nos(safe_keys), label_to_index(option, safe_keys))
    )
    exploded = normalised.select(
        "*", F.posexplode(options).alias("place", "option_key")
    )
    totals = materialize(
        exploded.withColumn("own_flag", option_flag)
        .groupBy(WAVE, "option_key")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("place") == 0).alias("listed_first"),
            F.count_if(as_flag(F.col("own_flag"))).alias("confirmed"),
        )
    )
    confirmed = F.when(
        label_to_index(option, safe_keys).isNotNull(), F.col("confirmed")
    ).alias("confirmed")
    return with_total(totals, "listed_first", [WAVE], "base").select(
        WAVE, "option_key", "listed", "base", confirmed
    )


def compute_option_contrast(survey: Survey, breakdown: str, value: Column) -> DataFrame:
    """Compare a banded value between respondents who did and did not tick each option, per `breakdown` group."""
    by = [survey.answer(breakdown).alias(breakdown), value.alias("value")]
    answer_counts = materialize(
        survey.answer_counts(survey.layout.questions, by, read_as=as_flag)
    )
    group_cols = [QUESTION, breakdown, ANSWER]
    histogram = (
        join_lookup(
            answered(answer_counts, *group_cols, "value"),
            filter_flag_questions(answer_counts),
            [QUESTION],
            "left_semi",
        )
        .groupBy(*map(column, group_cols), "value")
        .agg(F.sum("n").alias("n"))
    )

    def pivot_stat(stat_col: str, is_selected: bool) -> Column:
        return F.max(F.when(F.col(ANSWER) == is_selected, F.col(stat_col)))

    contrasts = (
        summarise_histogram(histogram, group_cols, "value")
        .groupBy(QUESTION, column(breakdown))
        .agg(
            pivot_stat("value_count", True).alias("n_yes"),
            pivot_stat("value_count", False).alias("n_no"),
            pivot_stat("mediana", True).alias("median_yes"),
            pivot_stat("mediana", False).alias("median_no"),
            F.try_divide(pivot_stat("media", True), pivot_stat("media", False)).alias(
                "mean_ratio"
            ),
        )
    )
    return answered(contrasts, "n_yes", "n_no")


def compute_quartiles(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute approximate quartiles of several numeric measures per group. Each is a value observed in the group."""
    values = F.array(*[measure.cast("double") for measure in measures.values()])
    quartiles = (
        answered(
            df.select(*map(column, by), F.posexplode(values).alias("measure", "value")),
            "value",
        )
        .groupBy(*map(column, by), "measure")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
    )
    quartile_cols = [
        F.col("p")[index].alias(name)
        for index, name in enumerate(("p25", "p50", "p75"))
    ]
    return quartiles.select(
        *map(column, by),
        index_to_label(F.col("measure"), list(measures)).alias("medida"),
        "n",
        *quartile_cols,
    )
