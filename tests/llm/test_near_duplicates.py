"""Test MinHash signatures against the sequential algorithm and duplicate groups against brute-force comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from surveywaves.llm import minhash, set_links
from surveywaves.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from surveywaves.llm.queries import minhash_near_dedup
from surveywaves.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    assert_rows,
    documents,
    make_edge_case_documents,
    split,
    words,
)

SIGNATURE_SIZE = minhash.SIGNATURE_SIZE


def deduplicate_brute_force(rows: list, threshold_percent: int) -> list[tuple]:
    texts = [split((text or "").encode().lower().decode()) for _, text in rows]
    shingle_sets = [
        {
            tuple(text[start : start + 5])
            for start in range(max(len(text) - 4, bool(text)))
        }
        for text in texts
    ]
    groups = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(tokens)), n_edits)
    return [
        f"edit{rng.randrange(3)}" if position in positions else word
        for position, word in enumerate(tokens)
    ]


def test_early_stopping_preserves_signatures():
    sets = [
        np.random.default_rng(size).integers(2**63, size=size, dtype=np.uint64)
        for size in (1, 0, 7, 150, 3000)
    ]
    for elements, signature in zip(sets, minhash.signatures(sets)):
        expected = np.full(SIGNATURE_SIZE, 2**64 - 1, np.uint64)
        rows = np.arange(len(elements))
        permutations = np.tile(np.arange(SIGNATURE_SIZE), (len(elements), 1))
        for rank in range(SIGNATURE_SIZE):
            swaps, hashes = minhash._draw_swaps_and_hashes(elements, rank)
            permutations[rows, rank], permutations[rows, swaps] = (
                permutations[rows, swaps],
                permutations[rows, rank],
            )
            np.minimum.at(expected, permutations[:, rank], hashes)
        assert (signature == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(600, 40), dtype=np.uint64)
    estimates = (
        minhash.signatures(list(unions[:, :30]))
        == minhash.signatures(list(unions[:, 10:]))
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / SIGNATURE_SIZE


def test_lsh_banding_finds_all_pairs_at_threshold():
    unions = np.random.default_rng(2).integers(2**63, size=(1000, 100), dtype=np.uint64)
    band_width = minhash.choose_band_width(0.8)
    left_bands, right_bands = (
        minhash.hash_bands(minhash.signatures(list(subsets)), band_width)
        for subsets in (unions[:, :90], unions[:, 10:])
    )
    assert (left_bands == right_bands).any(axis=1).all()
    with pytest.raises(ValueError, match="cannot find"):
        minhash.choose_band_width(0.01)


def test_grouping_handles_transitive_matches_threshold_ties_and_edge_cases(spark):
    rng = random.Random(3)
    chain = words(rng, 260)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    texts = [chain[start : start + 120] for start in range(0, 140, 7)] + [
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
    ]
    texts += [
        ["Ab", "c"],
        ["aB", "C"],
        ["É"],
        ["é"],
        ["a"] * 3,
        ["a"] * 4,
        ["a"] * 5,
        ["a"] * 50,
    ]
    rows = (
        list(zip(rng.sample(range(99), len(texts)), map(" ".join, texts)))
        + make_edge_case_documents()
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows), percent=85),
        deduplicate_brute_force(rows, 85),
    )


def test_clusters_exceeding_tile_size_match_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    family_links = set_links._family_links
    calls = []
    monkeypatch.setattr(
        set_links, "_family_links", lambda *args: calls.append(1) or family_links(*args)
    )
    original = words(rng, 150)
    boilerplate = words(rng, 120)
    variants = [
        apply_random_edits(rng, original, rng.choice([0, 1, 1, 2, 3, 4, 5]))
        for _ in range(220)
    ]
    variants += [apply_random_edits(rng, text, 1) for text in variants[:60]]
    boilerplate_texts = [
        [*boilerplate, *words(rng, rng.randint(10, 60))] for _ in range(90)
    ]
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    *variants,
                    *boilerplate_texts,
                    *(
                        apply_random_edits(rng, text, 1)
                        for text in boilerplate_texts[:20]
                    ),
                ],
            )
        )
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows), tile_shingles=4000),
        deduplicate_brute_force(rows, 80),
    )
    assert calls


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = " ".join(words(random.Random(5), 80))
    docs = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, f"{text} more", "mine"), (4, None, "mine"), (5, "", "mine")]
    assert_rows(deduplicated_df.select("doc_id", "text", "node"), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, given_dir):
    assert_matches_sql(
        minhash_near_dedup(spark, given_dir), given_dir, NEAR_DUPLICATE_GROUPS_SQL
    )
