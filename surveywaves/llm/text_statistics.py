"""Text counts and ratios used by the quality filters. Words are split on ASCII whitespace."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np

from surveywaves.llm.arrays import range_mask, mix64, concat_ranges, find_duplicates
from surveywaves.llm.words import NON_SPACE, TokenizedTexts, flags, window_hashes

REPEAT_WINDOW_WORDS = 5

Statistics = dict[str, np.ndarray]


def _build_byte_mask(characters: str) -> bytes:
    return bytes(chr(value) in characters for value in range(256))


_COUNTED_BYTES = {
    # Each UTF-8 code point has exactly one byte that is not a continuation byte (10xxxxxx).
    "word_chars": bytes(
        NON_SPACE[value] and value >> 6 != 0b10 for value in range(256)
    ),
    "n_symbols": _build_byte_mask("#*$%&|<>"),
    "n_punctuation": _build_byte_mask(string.punctuation),
    "n_capitals": _build_byte_mask(string.ascii_uppercase),
    "n_digits": _build_byte_mask(string.digits),
}


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def count_statistics(words: TokenizedTexts, hashes: np.ndarray) -> Statistics:
    """Count each text's words, characters by class, non-blank lines and repetitions.

    `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words covered by a 5-gram that
    occurs more than once in the same text, including its first occurrence.
    """
    n_texts = len(words.counts)
    text_indices = words.owners()
    counts = {"n_words": words.counts}
    for name, byte_mask in _COUNTED_BYTES.items():
        counts[name] = np.add.reduceat(
            flags(words.data, byte_mask), words.text_bounds[:-1], dtype=np.int64
        )
    line_counts = [
        _count_lines(words.data[start:end])
        for start, end in pairwise(words.text_bounds.tolist())
    ]
    counts["n_lines"], counts["n_dup_lines"] = np.array(line_counts).T

    salted_hashes = hashes + mix64(np.arange(n_texts, dtype=np.uint64))[text_indices]
    starts = concat_ranges(
        words.bounds[:-1], words.bounds[1:] - REPEAT_WINDOW_WORDS + 1
    )
    repeat_starts = starts[
        find_duplicates(window_hashes(salted_hashes, REPEAT_WINDOW_WORDS)[starts])[0]
    ]
    repeat_mask = range_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words)
    )
    counts["n_repeat_words"] = np.bincount(text_indices[repeat_mask], minlength=n_texts)
    n_duplicates, n_duplicate_groups = (
        np.bincount(text_indices[positions], minlength=n_texts)
        for positions in find_duplicates(salted_hashes)
    )
    counts["n_distinct_words"] = words.counts - n_duplicates + n_duplicate_groups
    return counts


def compute_ratios(counts: Statistics) -> Statistics:
    """Convert the counts to length-normalized ratios. All are 0 for a text without words."""

    def safe_ratio(numerator: np.ndarray, denominator_key: str) -> np.ndarray:
        return numerator / np.maximum(counts[denominator_key], 1)

    n_non_lowercase = (
        counts["n_punctuation"] + counts["n_capitals"] + counts["n_digits"]
    )
    return {
        "word_length": safe_ratio(counts["word_chars"], "n_words"),
        "symbol_share": safe_ratio(counts["n_symbols"], "word_chars"),
        "punctuation_share": safe_ratio(counts["n_punctuation"], "word_chars"),
        "capital_share": safe_ratio(counts["n_capitals"], "word_chars"),
        "digit_share": safe_ratio(counts["n_digits"], "word_chars"),
        "small_letter_share": safe_ratio(
            counts["word_chars"] - n_non_lowercase, "word_chars"
        ),
        "duplicate_line_share": safe_ratio(counts["n_dup_lines"], "n_lines"),
        "repeat_share": safe_ratio(counts["n_repeat_words"], "n_words"),
        "word_variety": np.log1p(counts["n_distinct_words"])
        / np.log1p(np.maximum(counts["n_words"], 1)),
    }
