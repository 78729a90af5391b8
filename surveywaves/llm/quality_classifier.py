"""Train a document quality classifier with weak supervision, without manual labels.

Overlapping heuristic labelling functions vote on every document. A label model estimates their accuracies from the
votes across the corpus, and its posterior probabilities are used as soft labels to train a logistic regression on
hashed features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import flat, to_list_array, mix64, offsets, sizes
from surveywaves.llm.frames import (
    DOC_JOIN_KEYS,
    select_keyed_docs,
    map_texts,
    make_text_udf,
    sample_training_rows,
    sanitized_text,
)
from surveywaves.llm.text_statistics import Statistics, count_statistics, compute_ratios
from surveywaves.llm.weak_labels import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from surveywaves.llm.words import TokenizedTexts

FEATURE_BITS = 17
MAX_TRAINING_DOCS = 20_000

_DOCS_PER_SHARD = 2_500
_STEPS = 100
_STEP_SIZE = 0.5
_DAMPING = 0.002
_RIDGE = 1e-5


class LabellingFunction(NamedTuple):
    """A heuristic that labels texts by thresholding one statistic.

    It votes `JUNK` at or beyond the `junk` threshold and `GOOD` at or beyond `good` in the opposite direction. It
    abstains between the thresholds, and on texts with fewer than `min_words` words, whose ratios are unreliable.
    """

    statistic: str
    good: float
    junk: float
    min_words: int = 10

    def vote(self, statistics: Statistics) -> np.ndarray:
        junk_score = (statistics[self.statistic] - self.good) / (self.junk - self.good)
        too_short = statistics["n_words"] < self.min_words
        return np.select(
            [too_short, junk_score <= 0, junk_score >= 1],
            [ABSTAIN, GOOD, JUNK],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("word_length", good=9, junk=14),
    LabellingFunction("symbol_share", good=0.02, junk=0.05, min_words=1),
    LabellingFunction("punctuation_share", good=0.07, junk=0.1),
    LabellingFunction("capital_share", good=0.12, junk=0.3),
    LabellingFunction("digit_share", good=0.12, junk=0.3),
    LabellingFunction("small_letter_share", good=0.88, junk=0.6, min_words=3),
    LabellingFunction("duplicate_line_share", good=0.15, junk=0.4),
    LabellingFunction("repeat_share", good=0.2, junk=0.4),
    LabellingFunction("word_variety", good=0.85, junk=0.78),
)


def _compute_text_statistics(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, Statistics]:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    counts = count_statistics(words, hashes)
    return words, hashes, counts | compute_ratios(counts)


def _build_vote_matrix(
    statistics: Statistics, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([labeller.vote(statistics) for labeller in labellers])


def _hash_features(
    words: TokenizedTexts, hashes: np.ndarray, statistics: Statistics
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each text's words, suffixes and binned statistics into CSR row offsets, feature indices and values."""
    data = np.frombuffer(words.data, np.uint8)
    word_rows = words.owners()
    text_rows = np.arange(len(words.counts))
    penultimate_bytes = data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    suffix_hashes = mix64((penultimate_bytes << 8 | data[words.ends - 1]) << 32)
    numeric_features = [
        statistics["n_words"] / 10,
        *compute_ratios(statistics).values(),
    ]
    bin_hashes = [
        mix64(
            (2 * np.log2(1 + 50 * values)).astype(np.uint64) + np.uint64((i + 1) << 48)
        )
        for i, values in enumerate(numeric_features)
    ]

    def pack_keys(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        return rows << FEATURE_BITS | (features >> (64 - FEATURE_BITS)).view(np.int64)

    word_keys, term_counts = np.unique(
        np.append(pack_keys(word_rows, hashes), pack_keys(word_rows, suffix_hashes)),
        return_counts=True,
    )
    all_keys = np.concatenate(
        [word_keys, *(pack_keys(text_rows, features) for features in bin_hashes)]
    )
    values = np.append(
        np.sqrt(term_counts / words.counts[word_keys >> FEATURE_BITS]),
        np.ones(len(bin_hashes) * len(text_rows)),
    )
    order = np.argsort(all_keys, kind="stable")
    feature_indices = (all_keys[order] & (2**FEATURE_BITS - 1)).astype(np.int32)
    return (
        offsets(np.bincount(all_keys >> FEATURE_BITS)),
        feature_indices,
        values[order].astype(np.float32),
    )


def _tally_votes(
    batch: pa.RecordBatch, labellers: Sequence[LabellingFunction]
) -> pa.RecordBatch:
    votes, counts = np.unique(
        _build_vote_matrix(_compute_text_statistics(batch["text"])[2], labellers),
        axis=0,
        return_counts=True,
    )
    return pa.record_batch({"votes": votes.tolist(), "n": counts})


def _build_training_examples(
    batch: pa.RecordBatch,
    labellers: Sequence[LabellingFunction],
    label_model: LabelModel,
) -> pa.RecordBatch:
    words, hashes, statistics = _compute_text_statistics(batch["text"])
    row_offsets, feature_indices, values = _hash_features(words, hashes, statistics)
    labels = label_model.chance_of_good(_build_vote_matrix(statistics, labellers))
    return pa.record_batch(
        {
            "shard": batch["shard"],
            "label": labels,
            "slots": to_list_array(row_offsets, feature_indices),
            "values": to_list_array(row_offsets, values),
        }
    )


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit a logistic regression to soft labels with full-batch AdaGrad."""
    feature_indices = flat(examples["slots"]).astype(np.intp)
    values = flat(examples["values"])
    counts = sizes(examples["slots"])
    labels = examples["label"].to_numpy()
    row_starts = offsets(counts)[:-1]
    weights, squared_grad_sum = np.zeros((2, 2**FEATURE_BITS))
    for _ in range(_STEPS):
        errors = (
            sigmoid(np.add.reduceat(weights[feature_indices] * values, row_starts))
            - labels
        ) / len(labels)
        gradient = (
            np.bincount(
                feature_indices, np.repeat(errors, counts) * values, len(weights)
            )
            + _RIDGE * weights
        )
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / (np.sqrt(squared_grad_sum) + _DAMPING)
    return pa.table(
        {"n": [len(labels)], "weights": [weights.astype(np.float32).tobytes()]}
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the weights of the classifier trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is of good quality, or 0 if it is null or has no words."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            words, hashes, statistics = _compute_text_statistics(texts)
            row_offsets, feature_indices, values = _hash_features(
                words, hashes, statistics
            )
            logits = np.add.reduceat(
                self.weights[feature_indices] * values,
                row_offsets[:-1],
                dtype=np.float64,
            )
            return pa.array(np.where(words.counts > 0, sigmoid(logits), 0.0))

        return make_text_udf(predict_proba, "double")(text)


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit the label model on all documents, then the classifier on a sample of up to roughly `max_training_docs`.

    Votes are collected to the driver only as counts per vote combination. The classifier is trained separately on each
    shard of the sample, and the weights are averaged.
    """
    texts = select_keyed_docs(docs)
    partial_counts = map_texts(
        texts.select("text"),
        partial(_tally_votes, labellers=labellers),
        "votes array<long>, n long",
    )
    vote_counts = partial_counts.groupBy("votes").agg(F.sum("n").alias("n")).toArrow()
    label_model = fit_label_model(
        flat(vote_counts["votes"]).reshape(-1, len(labellers)),
        vote_counts["n"].to_numpy(),
    )

    n_shards = math.ceil(
        min(vote_counts["n"].to_numpy().sum() + 1, max_training_docs) / _DOCS_PER_SHARD
    )
    sample = sample_training_rows(texts, DOC_JOIN_KEYS, max_training_docs)
    examples = map_texts(
        sample.select(
            F.pmod(F.hash(*DOC_JOIN_KEYS), F.lit(n_shards)).alias("shard"), "text"
        ),
        partial(_build_training_examples, labellers=labellers, label_model=label_model),
        "shard int, label double, slots array<int>, values array<float>",
    )
    shard_models = (
        examples.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(_fit_shard, "n long, weights binary")
    )
    weighted_sum = np.zeros(2**FEATURE_BITS, np.float32)
    n_examples = 0
    for n, weights in shard_models.collect():
        weighted_sum = weighted_sum + n * np.frombuffer(weights, np.float32)
        n_examples = n_examples + n
    return QualityModel(label_model, weighted_sum / max(n_examples, 1))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `quality_score` and a `kept` flag (score >= `threshold`) for each input row.

    Texts that are null or have no words score 0, and long texts are not truncated. Duplicate rows get identical
    results. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", model.score(sanitized_text()).alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `classify_quality` marks as `kept`, preserving all columns."""
    return docs.filter(model.score(sanitized_text()) >= threshold)
