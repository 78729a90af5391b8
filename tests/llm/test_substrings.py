"""Test substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from surveywaves.llm import substrings
from surveywaves.llm.queries import substring_dedup
from surveywaves.llm.statements import WORDS_OUTSIDE_REPEATS_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    assert_rows,
    documents,
    make_edge_case_documents,
    split,
    words,
)


def brute_force_repeated_substrings(rows: list, length: int) -> list[tuple]:
    texts = [split(text) for _, text in rows]
    windows = [
        [
            " ".join(text[start : start + length])
            for start in range(len(text) - length + 1)
        ]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(length)
        }
        result.append(
            (
                doc_id,
                len(text),
                len(removed_positions),
                " ".join(
                    word for i, word in enumerate(text) if i not in removed_positions
                ),
            )
        )
    return result


def test_deduplication_handles_window_length_boundaries_and_edge_cases(spark):
    rng, texts = random.Random(1), []
    for length in (8, 9, 17, 18, 34, 35, 36, 69, 200):
        passage = words(rng, length)
        texts += [
            [f"<{length}", *passage, f"{length}>", *words(rng, 20)],
            [*words(rng, 30), *passage],
        ]
    repeated_passage = words(rng, 40)
    split_passage = words(rng, 40)
    texts += [
        [*repeated_passage, "between", *repeated_passage],
        ["la"] * 35,
        ["li"] * 36,
        split_passage,
        split_passage[:20],
        split_passage[20:],
    ]
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()
    assert_rows(
        substrings.remove_repeats(documents(spark, rows)),
        brute_force_repeated_substrings(rows, 35),
    )


@pytest.mark.parametrize(("min_words", "first_length"), [(13, 2), (1, 9)])
def test_deduplicates_two_word_vocabulary_across_many_buckets(
    spark, monkeypatch, min_words, first_length
):
    monkeypatch.setattr(substrings, "BUCKET_TEXT_BYTES", 200)
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(80))))
        for doc_id in range(100)
    ] + [(100, "once")]
    deduplicated_df = substrings.remove_repeats(
        documents(spark, rows), min_words, first_length
    )
    assert_rows(deduplicated_df, brute_force_repeated_substrings(rows, min_words))


def test_window_length_doubles_until_no_candidates_remain(spark):
    long_text, short_text = (
        " ".join(words(random.Random(seed), count))
        for seed, count in ((3, 45), (4, 12))
    )
    docs = documents(
        spark, [(1, f"x {long_text} y {short_text}"), (2, long_text), (3, short_text)]
    )
    expected = [
        (doc_id, length, start, start + 45)
        for length in (10, 20, 40)
        for doc_id, start in ((1, 1), (2, 0))
    ]
    assert_rows(
        substrings.repeated_spans(docs, 10, 10),
        [*expected, (1, 10, 47, 59), (3, 10, 0, 12)],
    )


def test_frequent_window_does_not_skew_buckets():
    bucket_sizes = Counter()
    for batch_start in range(0, 5000, 50):
        keys = np.arange(batch_start, batch_start + 50)
        batch = pa.record_batch(
            {"doc_key": keys, "text_key": keys.astype(np.int32), "text": ["a b c"] * 50}
        )
        for row in substrings._hash_candidate_windows(
            batch, 3, 64, np.int64
        ).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["hashes"])
    assert max(bucket_sizes.values()) < 0.1 * bucket_sizes.total()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert_rows(
        substrings.remove_repeats(documents(spark, rows)),
        brute_force_repeated_substrings(rows, 35),
    )


def test_query_matches_reference_sql(spark, given_dir):
    assert_matches_sql(
        substring_dedup(spark, given_dir), given_dir, WORDS_OUTSIDE_REPEATS_SQL
    )
