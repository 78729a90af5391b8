"""Classify free-text answers, such as job titles, into the labels of a closed-ended question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.text import distinct_words, with_text_key
from surveywaves.models.learning import HELD_OUT, is_held_out, filter_training_rows
from surveywaves.names import RESPONSE_ID
from surveywaves.operators.counts import counts, with_total
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.survey import Survey
from surveywaves.session import materialize

# A feature votes only for labels with at least this share of its rows, which limits it to ten labels.
MIN_FEATURE_SHARE = 0.1
# Pseudocount added to each feature's total, so that a feature seen once cannot vote with full confidence.
SMOOTHING = 2
# Votes are shares raised to this power, so that one highly predictive word outweighs several weak ones.
VOTE_EXPONENT = 3


def _explode_features(texts: DataFrame) -> DataFrame:
    """Return one row per text and feature (`cue`): each distinct word, plus the full text."""
    full_text_feature = F.concat(F.lit("="), F.col("text"))
    return texts.withColumn(
        "cue",
        F.explode(F.array_append(distinct_words(F.col("text")), full_text_feature)),
    )


def _compute_feature_votes(examples: DataFrame) -> DataFrame:
    feature_label_counts = (
        _explode_features(examples).groupBy("cue", "label").agg(F.sum("n").alias("n"))
    )
    predictive_features = with_total(
        feature_label_counts, "n", ["cue"], "total"
    ).filter(F.col("n") >= MIN_FEATURE_SHARE * F.col("total"))
    vote = F.pow(F.col("n") / (F.col("total") + SMOOTHING), VOTE_EXPONENT)
    return predictive_features.select(
        "cue", "label", vote.cast("decimal(8,7)").alias("vote")
    )


def autocode(
    survey: Survey, text_question: str, label_question: str, min_examples: int
) -> DataFrame:
    """Return the normalized `text`, actual `label` and `prediction` for each current response with a free-text answer.

    Only labels with at least `min_examples` training rows can be predicted. The model is a table of
    votes that is joined to the distinct texts, so neither words nor labels have to fit in memory.
    A text with no known features falls back to the most common label.
    """
    answers = survey.current_values(
        survey.answer(text_question).alias("text"),
        survey.answer(label_question).alias("label"),
    )
    normalized = with_text_key(answers, "text", "text").filter(F.col("text") != "")
    responses = materialize(
        normalized.select(RESPONSE_ID, is_held_out(F.col(RESPONSE_ID)), "text", "label")
    )

    examples = counts(filter_training_rows(responses, "label"), ["text", "label"])
    classes = materialize(
        examples.groupBy("label")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_examples)
    )
    votes = _compute_feature_votes(
        join_lookup(examples, classes, ["label"], "left_semi")
    )
    features = _explode_features(responses.select("text").distinct())
    scores = (
        features.join(votes, "cue")
        .groupBy("text", "label")
        .agg(F.sum("vote").alias("n"))
    )

    top_label = F.min_by("label", F.struct(-F.col("n"), "label")).alias("prediction")
    classified = join_lookup(
        responses, scores.groupBy("text").agg(top_label), ["text"], "left"
    )
    prediction = F.coalesce("prediction", classes.agg(top_label).scalar()).alias(
        "prediction"
    )
    return classified.select(RESPONSE_ID, HELD_OUT, "text", "label", prediction)
