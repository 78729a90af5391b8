"""Train a classifier on review labels to predict whether two differently worded columns ask the same question."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.text import character_ngrams, jaccard, distinct_words
from surveywaves.models.learning import (
    HELD_OUT,
    is_held_out,
    filter_training_rows,
    with_probability,
)
from surveywaves.names import CODE, KEY
from surveywaves.operators.crosswalk import explode_headers, with_keys
from surveywaves.operators.families import join_reviews_to_columns
from surveywaves.session import materialize

REG_PARAM = 0.1


def _join_column_pairs(waves: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to its two columns, as `a` and `b` in canonical order. Drop reviews missing either column."""
    review_columns = with_keys(join_reviews_to_columns(reviews, explode_headers(waves)))
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("survey_id", "wave_id", "column_no", CODE, KEY))
    )
    pairs = (
        review_columns.groupBy("review_id", "same_question")
        .agg(sorted_columns.alias("ends"))
        .filter(F.size("ends") == 2)
    )
    return pairs.selectExpr(
        "review_id", "same_question", "ends[0] AS a", "ends[1] AS b"
    )


def _set_similarities(left: Column, right: Column) -> list[Column]:
    n_shared = F.size(F.array_intersect(left, right))
    return [
        jaccard(n_shared, F.size(left), F.size(right)),
        F.try_divide(n_shared, F.least(F.size(left), F.size(right))),
    ]


def _similarity_features() -> Column:
    """Build text and position similarity features for a column pair. Character trigrams are robust to typos."""
    words_a, words_b = (distinct_words(F.col(f"{side}.{KEY}")) for side in "ab")

    def log_char_count(words: Column) -> Column:
        return F.log1p(F.length(F.array_join(words, "")))

    features = [
        *_set_similarities(words_a, words_b),
        *_set_similarities(
            *(character_ngrams(F.col(f"{side}.{KEY}"), 3) for side in "ab")
        ),
        log_char_count(F.array_intersect(words_a, words_b)),
        F.least(
            log_char_count(F.array_except(words_a, words_b)),
            log_char_count(F.array_except(words_b, words_a)),
        ),
        F.log1p(F.abs(F.col("a.column_no") - F.col("b.column_no"))),
        F.col(f"a.{CODE}") == F.col(f"b.{CODE}"),
    ]
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )


def score_reviews(waves: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score every review, including pending ones, with the `probability` that its columns ask the same question.

    Whole surveys are held out, so the held-out accuracy measures performance on unseen questionnaires.
    """
    held_out = is_held_out(F.least("a.survey_id", "b.survey_id"))
    pairs = materialize(
        _join_column_pairs(waves, reviews).select(
            "review_id",
            held_out,
            "same_question",
            _similarity_features().alias("features"),
        )
    )
    training_count = filter_training_rows(pairs, "same_question").count()
    featurized = pairs.withColumn("features", array_to_vector("features"))
    scored = with_probability(featurized, "same_question", training_count, REG_PARAM)
    return scored.select("review_id", HELD_OUT, "same_question", "probability")
