"""Test the label model on simulated labelling functions and the classifier on held-out texts and labels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveywaves.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    train_quality_model,
)
from surveywaves.llm.queries import quality_classifier, read_table
from surveywaves.llm.weak_labels import ABSTAIN, GOOD, JUNK, fit_label_model
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def junk(rng: random.Random) -> str:
    """Generate low-quality text by corrupting synthetic text in one of four ways."""
    tokens = words(rng, rng.randint(40, 150))
    return rng.choice(
        [
            " | ".join(tokens),
            "### ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:3] * 40),
        ]
    )


def make_mixed_corpus(seed: int) -> list[tuple]:
    """Generate documents, using low-quality text for IDs divisible by five."""
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(3, 200)) if doc_id % 5 else junk(rng))
        for doc_id in range(300)
    ]


def test_label_model_recovers_accuracies_without_ground_truth_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.97, 0.9, 0.7, 0.6, 0.6])
    accuracy_on_junk = np.array([0.9, 0.6, 0.8, 0.6, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_good, GOOD, JUNK),
    )
    model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), max_steps=2000
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_junk],
        [accuracy_on_good, accuracy_on_junk],
        atol=0.03,
    )
    predictions = model.chance_of_good(votes) > 0.5, votes.sum(axis=1) >= 0
    model_accuracy, majority_accuracy = (
        (predicted == is_good[:, 0]).mean() for predicted in predictions
    )
    assert model_accuracy > majority_accuracy + 0.04


def test_classifies_held_out_texts_and_edge_cases(spark):
    model = train_quality_model(
        documents(spark, make_mixed_corpus(1) + make_edge_case_documents()),
        max_training_docs=250,
    )
    rows = make_mixed_corpus(2) + [
        row for row in make_edge_case_documents() if row[0] not in (-8, -9)
    ]
    expected_kept = [
        bool((text or "").strip()) and doc_id not in range(0, 300, 5)
        for doc_id, text in rows
    ]
    docs = documents(spark, rows)
    assert_rows(
        classify_quality(docs, model).drop("quality_score"),
        zip([doc_id for doc_id, _ in rows], expected_kept),
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.filter(
        "kept = 'mine'"
    ).count() == sum(expected_kept)


@pytest.mark.parametrize("count", [0, 1, 60])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(3)
    docs = documents(
        spark,
        [(doc_id, generate_text(rng, rng.randint(1, 90))) for doc_id in range(count)],
    )
    assert drop_low_quality(docs, train_quality_model(docs)).count() == count


def test_query_agrees_with_held_out_labels(spark, given_dir):
    labelled_df = quality_classifier(spark, given_dir).join(
        read_table(spark, given_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.05
