"""A BM25 inverted index that uses block-max WAND to find every item that meets a score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Here the threshold is fixed,
so the search prunes only items that cannot reach it and returns all others.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from surveywaves.llm.arrays import offsets

K1 = 1.2
B = 0.75
BLOCK_POSTINGS = 32

_FILTER_SLOTS_PER_TERM = 16


class InvertedIndex(NamedTuple):
    """Postings sorted by term and item. An impact is a term's BM25 score divided by the item's threshold."""

    terms: np.ndarray
    term_filter: np.ndarray
    term_max: np.ndarray
    posting_bounds: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_bounds: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray
    thresholds: np.ndarray


def build_inverted_index(
    terms: np.ndarray, item_ids: np.ndarray, threshold_ratios: np.ndarray
) -> InvertedIndex:
    """Build an inverted index from parallel arrays of hashed `terms` and the `item_ids` they occur in.

    A query matches item `i` if it scores at least `threshold_ratios[i]` times the item's score against its own text.
    """
    n_items = len(threshold_ratios)
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    postings, term_freqs = np.unique(term_ids * n_items + item_ids, return_counts=True)
    posting_terms, posting_items = np.divmod(postings, n_items)
    doc_freqs = np.bincount(posting_terms)
    item_lengths = np.bincount(item_ids, minlength=n_items)
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * item_lengths[posting_items] / item_lengths.mean())
    scores = idf[posting_terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    thresholds = threshold_ratios * np.bincount(posting_items, scores, n_items)
    impacts = scores / thresholds[posting_items]

    posting_bounds = offsets(doc_freqs)
    block_starts = np.flatnonzero(
        (np.arange(len(posting_items)) - posting_bounds[posting_terms]) % BLOCK_POSTINGS
        == 0
    )
    term_filter = np.zeros(
        2 ** (_FILTER_SLOTS_PER_TERM * len(vocabulary)).bit_length(), bool
    )
    term_filter[vocabulary.view(np.int64) & (len(term_filter) - 1)] = True
    return InvertedIndex(
        terms=vocabulary,
        term_filter=term_filter,
        term_max=np.maximum.reduceat(impacts, posting_bounds[:-1]),
        posting_bounds=posting_bounds.astype(np.int32),
        items=posting_items.astype(np.int32),
        impacts=impacts,
        block_bounds=np.searchsorted(block_starts, posting_bounds).astype(np.int32),
        block_last=np.maximum.reduceat(posting_items, block_starts).astype(np.int32),
        block_max=np.maximum.reduceat(impacts, block_starts),
        thresholds=thresholds,
    )


def find_terms(
    index: InvertedIndex, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in the index and return the input positions and term IDs of the matches."""
    candidates = np.flatnonzero(
        index.term_filter[hashes.view(np.int64) & (len(index.term_filter) - 1)]
    )
    term_ids = np.minimum(
        np.searchsorted(index.terms, hashes[candidates]), len(index.terms) - 1
    )
    is_match = index.terms[term_ids] == hashes[candidates]
    return candidates[is_match], term_ids[is_match]


class _PostingsCursor:
    """A cursor over one term's postings list. `item` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term_id: int) -> None:
        self.index = index
        self.place, self.end = index.posting_bounds[term_id : term_id + 2].tolist()
        self.block, self.blocks_end = index.block_bounds[term_id : term_id + 2].tolist()
        self.max_impact = float(index.term_max[term_id])
        self.item = int(index.items[self.place])

    def advance(self, target_item: float) -> None:
        self.place = bisect_left(self.index.items, target_item, self.place, self.end)
        self.item = (
            int(self.index.items[self.place]) if self.place < self.end else math.inf
        )

    def block_at(self, target_item: int) -> tuple[float, float]:
        """Seek to the block for `target_item` without reading postings, and return its max impact and last item."""
        self.block = bisect_left(
            self.index.block_last, target_item, self.block, self.blocks_end
        )
        if self.block == self.blocks_end:
            return 0.0, math.inf
        return self.index.block_max[self.block], int(self.index.block_last[self.block])


def search(index: InvertedIndex, terms: Iterable[int]) -> Iterator[tuple[int, float]]:
    """Yield (item, BM25 score) for every item that meets its threshold, given the query's distinct term IDs."""
    cursors = [_PostingsCursor(index, term_id) for term_id in terms]
    while True:
        cursors = sorted(
            (cursor for cursor in cursors if cursor.item < math.inf),
            key=lambda cursor: cursor.item,
        )
        pivot_index = bisect_left(
            list(accumulate(cursor.max_impact for cursor in cursors)), 1
        )
        if pivot_index == len(cursors):
            return
        pivot_item = target_item = cursors[pivot_index].item
        leading_cursors = [cursor for cursor in cursors if cursor.item <= pivot_item]
        block_maxima, block_last_items = zip(
            *(cursor.block_at(pivot_item) for cursor in leading_cursors)
        )
        if sum(block_maxima) < 1:
            target_item = min(
                [
                    min(block_last_items) + 1,
                    *(cursor.item for cursor in cursors[len(leading_cursors) :]),
                ]
            )
        elif leading_cursors[0].item == pivot_item:
            total_impact = sum(
                index.impacts[cursor.place] for cursor in leading_cursors
            )
            if total_impact >= 1:
                yield pivot_item, float(total_impact * index.thresholds[pivot_item])
            target_item = pivot_item + 1
        for cursor in leading_cursors:
            cursor.advance(target_item)
