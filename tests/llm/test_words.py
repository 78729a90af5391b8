"""Test the array utilities shared by all text operators against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from surveywaves.llm.arrays import find_duplicates, iter_text_slices
from surveywaves.llm.words import TokenizedTexts, window_hashes
from tests.llm.corpus import split


@settings(max_examples=200)
@given(
    st.lists(
        st.none() | st.text(" \t\n\x0b\x00\xa0aé😀", max_size=70),
        min_size=1,
        max_size=6,
    )
)
def test_tokenizing_hashing_and_joining_match_python_strings(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(split, texts))
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.joined(np.arange(len(tokenized))).to_pylist() == list(
        map(" ".join, expected)
    )
    tokens = [word for text in expected for word in text]
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_word_hash_depends_on_every_byte():
    tokens = {
        "a" * position + "b" + "a" * (length - position)
        for length in range(70)
        for position in range(length + 1)
    }
    assert len(set(TokenizedTexts(pa.array([" ".join(tokens)])).hashes())) == len(
        tokens
    )


def test_window_hashes_match_iff_windows_are_equal():
    tokens = random.Random(1).choices("ab", [9, 1], k=4000)
    token_hashes = TokenizedTexts(pa.array([" ".join(tokens)])).hashes()
    for length in (1, 2, 3, 5, 9, 35):
        windows = [
            tuple(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        hashed_windows = window_hashes(token_hashes, length)[: len(windows)].tolist()
        assert (
            len(set(windows))
            == len(set(hashed_windows))
            == len(set(zip(windows, hashed_windows)))
        )


def test_finds_duplicates_in_arrays_of_any_size():
    for values, expected in (
        ([], []),
        ([4], []),
        ([4, 4], [0, 1]),
        ([7, 1, 7, 2, 1, 7], [0, 1, 2, 4, 5]),
    ):
        duplicate_indices, representative_indices = find_duplicates(
            np.array(values, np.int64)
        )
        assert sorted(duplicate_indices) == expected
        assert sorted(values[i] for i in representative_indices) == sorted(
            {values[i] for i in expected}
        )


def test_slices_cover_every_row_once_and_end_after_a_long_text():
    texts = pa.array([None, "x" * 5000, "", "y", "z" * 600, "z" * 600])
    batches = [
        list(range(len(texts)))[row_slice]
        for row_slice in iter_text_slices(texts, 1000)
    ]
    assert (
        batches[0] == [0, 1]
        and sum(batches, []) == list(range(6))
        and not list(iter_text_slices(texts[:0]))
    )
