"""Extract themes from free-text answers by clustering co-occurring words.

The vocabulary stays distributed regardless of its size. Word embeddings are initialised pseudo-randomly and repeatedly
replaced by the mean embedding of the texts containing the word, so words of one theme converge in direction. The signs
of an embedding determine its cell (hash bucket), and themes are communities in the fixed-size graph of cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveywaves.functions.columns import typed_literal
from surveywaves.functions.text import distinct_words, with_text_key
from surveywaves.models.vector_sums import collect_numpy_columns, sum_vectors
from surveywaves.names import RESPONSE_ID, WAVE
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.survey import Survey
from surveywaves.operators.waves import with_previous
from surveywaves.session import create_local_dataframe, materialize, shipped

MIN_WORD_LENGTH, MIN_WORD_COUNT = 3, 3
MIN_THEME_WORDS, SHOWN_WORDS = 3, 8

_AXES = [f"axis_{i}" for i in range(10)]
_CELL_COUNT = 2 ** len(_AXES)
_SMOOTHING_STEPS = 4


def _load_stop_words(spark: SparkSession, language: str) -> list[str]:
    df = create_local_dataframe(
        spark,
        [(" ".join(StopWordsRemover.loadDefaultStopWords(language)),)],
        "text string",
    )
    return (
        with_text_key(df, "text", "key").select(distinct_words(F.col("key"))).first()[0]
    )


def _assign_word_cells(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency `n` and a `cell` shared by words used in similar contexts."""
    means = [F.avg(axis).alias(axis) for axis in _AXES]
    embeddings = vocabulary.withColumns(
        {axis: F.hash("word", F.lit(axis)) / 2**31 for axis in _AXES}
    )
    for _ in range(_SMOOTHING_STEPS):
        texts = (
            tokens.join(embeddings, "word")
            .groupBy(RESPONSE_ID)
            .agg(F.collect_list("word").alias("words"), *means)
        )
        smoothed = (
            texts.withColumn("word", F.explode("words"))
            .groupBy("word")
            .agg(F.count("*").alias("n"), *means)
        )
        embeddings = materialize(smoothed)
    centroid = embeddings.agg(
        *[F.sum(F.col("n") * F.col(axis)) / F.sum("n") for axis in _AXES]
    ).first()
    sign_bits = [
        (F.round(F.col(axis) - F.lit(mean), 9) > 0).cast("int")
        for axis, mean in zip(_AXES, centroid)
    ]
    return embeddings.select(
        "word", "n", sum(bit * 2**i for i, bit in enumerate(sign_bits)).alias("cell")
    )


@shipped
def _compute_cell_cooccurrence(texts: pa.ListArray) -> np.ndarray:
    """Return the flattened cell co-occurrence matrix. Each token has total weight 1, so long texts do not dominate."""
    lengths = texts.value_lengths().to_numpy()
    cells, column_indices = np.unique(texts.flatten(), return_inverse=True)
    cell_counts = np.zeros((len(texts), len(cells)))
    np.add.at(
        cell_counts, (np.repeat(np.arange(len(texts)), lengths), column_indices), 1
    )
    weighted = cell_counts / np.maximum(lengths - 1, 1)[:, None]
    cooccurrence = np.zeros((_CELL_COUNT, _CELL_COUNT))
    cooccurrence[np.ix_(cells, cells)] = weighted.T @ cell_counts - np.diag(
        weighted.sum(axis=0)
    )
    return cooccurrence.ravel()


def _cluster_cells(
    adjacency: np.ndarray, word_counts: np.ndarray
) -> tuple[list[int | None], list[float]]:
    """Cluster cells by greedy modularity maximisation (Newman, 2004), which also determines the number of clusters.

    Return each cell's theme ID, numbered from 1 by descending size, and its cluster's share of the total edge weight.
    The theme is None for clusters with fewer than `MIN_THEME_WORDS` words.
    """
    adjacency = adjacency / (adjacency.sum() or 1)
    degrees = adjacency.sum(axis=1)
    clusters = np.arange(len(adjacency))
    gains = adjacency - np.outer(degrees, degrees)
    np.fill_diagonal(gains, -np.inf)
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        clusters[clusters == source] = target
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
    cluster_shares = np.bincount(clusters, degrees)
    eligible = np.flatnonzero(np.bincount(clusters, word_counts) >= MIN_THEME_WORDS)
    theme_ids = {
        cluster: i
        for i, cluster in enumerate(
            sorted(eligible, key=lambda cluster: -cluster_shares[cluster]), 1
        )
    }
    return list(map(theme_ids.get, clusters)), cluster_shares[clusters].tolist()


def _assign_word_themes(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each `word` with its document frequency `n`, its `theme` and its `weight` in that theme.

    The weight is the mean share of co-occurring words in the same theme, minus the share expected by chance,
    so generic words have a weight near zero.
    """
    cells = _assign_word_cells(tokens, vocabulary)
    texts = (
        tokens.join(cells, "word")
        .groupBy(RESPONSE_ID)
        .agg(F.collect_list(F.struct("word", "cell")).alias("words"))
    )
    texts = materialize(texts.withColumn("cells", F.col("words.cell")))
    adjacency = sum_vectors(
        texts, "cells", _compute_cell_cooccurrence, _CELL_COUNT**2
    ).reshape(_CELL_COUNT, _CELL_COUNT)
    themes, shares = _cluster_cells(
        adjacency.round(6),
        np.bincount(*collect_numpy_columns(cells.groupBy("cell").count()), _CELL_COUNT),
    )

    token_themes = texts.select(
        RESPONSE_ID, F.size("words").alias("length"), F.inline("words")
    ).withColumns(
        {
            "theme": F.get(typed_literal(themes, "array<int>"), "cell"),
            "chance": F.get(typed_literal(shares, "array<double>"), "cell"),
        }
    )
    in_theme_share = F.try_divide(
        F.count("*").over(Window.partitionBy(RESPONSE_ID, "theme")) - 1,
        F.col("length") - 1,
    )
    weight = F.round(F.avg(F.col("company") - F.col("chance")), 6).alias("weight")
    grouped = (
        answered(token_themes, "theme")
        .withColumn("company", in_theme_share)
        .groupBy("word", "theme")
    )
    return grouped.agg(F.count("*").alias("n"), weight).filter("weight > 0")


def _get_top_words(word_themes: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("theme").orderBy(
        F.desc(F.col("weight") * F.col("n")), "word"
    )
    top_words = word_themes.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= SHOWN_WORDS)
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )


def compute_theme_shares(survey: Survey, question: str, language: str) -> DataFrame:
    """Return each theme's `top_words` and, per wave, its text count `n`, `share` and `share_change`.

    Themes are fitted on all current responses with waves pooled, using words found in at least `MIN_WORD_COUNT` texts.
    Each text is assigned the theme with the highest total word weight, or a null theme if it has no theme words.
    """
    spark = survey.records.sparkSession
    words = F.array_except(
        distinct_words(F.col("key")),
        typed_literal(_load_stop_words(spark, language), "array<string>"),
    )
    answers = answered(
        survey.current_values(survey.answer(question).alias("text")), "text"
    )
    texts = materialize(
        with_text_key(answers, "text", "key").select(
            RESPONSE_ID, WAVE, words.alias("words")
        )
    )
    tokens = texts.select(RESPONSE_ID, F.explode("words").alias("word")).filter(
        F.length("word") >= MIN_WORD_LENGTH
    )
    word_themes = materialize(
        _assign_word_themes(
            tokens, counts(tokens, ["word"]).filter(F.col("n") >= MIN_WORD_COUNT)
        )
    )

    score = F.round(F.sum("weight"), 6).alias("score")
    scores = tokens.join(word_themes, "word").groupBy(RESPONSE_ID, "theme").agg(score)
    top_themes = scores.groupBy(RESPONSE_ID).agg(
        F.max_by("theme", F.struct("score", -F.col("theme"))).alias("theme")
    )
    theme_counts = counts(texts.join(top_themes, RESPONSE_ID, "left"), [WAVE, "theme"])
    shares = theme_counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(WAVE))
    )
    lagged_shares = with_previous(shares, "share", ["theme"], survey.layout.labels)
    return lagged_shares.join(_get_top_words(word_themes), "theme", "left").select(
        WAVE,
        "theme",
        "top_words",
        "n",
        "share",
        (F.col("share") - F.col("previous_share")).alias("share_change"),
    )
