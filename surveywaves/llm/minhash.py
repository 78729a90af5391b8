"""Word shingling, SuperMinHash signatures, and locality-sensitive hashing (LSH) bands.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surveywaves.llm.arrays import GOLDEN_RATIO_64, mix64
from surveywaves.llm.words import TokenizedTexts, window_hashes

SIGNATURE_SIZE = 192
MAX_FALSE_NEGATIVE_RATE = 1e-6

_EMPTY_SLOT = np.uint64(2**64 - 1)
_SALTS = np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted hashes.

    A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return window_hashes(word_hashes[start:end], end - start, seed=end - start)[
                :1
            ]
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_distinct_shingles(start, end)
        for start, end in pairwise(words.bounds.tolist())
    ]


def _draw_swaps_and_hashes(
    elements: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and fixed-point hash value (`rank` plus a random fraction)."""
    bits = mix64(elements + _SALTS[rank])
    swap_indices = rank + (
        ((bits & np.uint64(2**24 - 1)).view(np.int64) * (SIGNATURE_SIZE - rank)) >> 24
    )
    return swap_indices, np.uint64(rank << 40) | (bits >> 24)


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a SuperMinHash signature of `SIGNATURE_SIZE` slots for each set, one per row.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element visits the slots in its own random permutation, generating hash values that increase with rank, and
    each slot keeps the minimum. An element rarely supplies the minimum for two slots, which reduces variance. A set
    can stop early once all its slots are filled, because later ranks cannot produce a smaller value.
    """
    elements, set_indices = np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(members) for members in sets]
    )
    min_hashes = np.full((len(sets), SIGNATURE_SIZE), _EMPTY_SLOT)

    def update_slots(
        set_indices: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update the slot minimums and return a mask of the elements whose set still has an empty slot."""
        np.minimum.at(min_hashes.ravel(), set_indices * SIGNATURE_SIZE + slots, values)
        return (min_hashes == _EMPTY_SLOT).any(axis=1)[set_indices]

    # Large sets fill every slot at rank 0, so only the elements of small sets need a Fisher-Yates table.
    swap_indices, values = _draw_swaps_and_hashes(elements, 0)
    active = update_slots(set_indices, swap_indices, values)
    elements, set_indices = elements[active], set_indices[active]
    table_offsets = np.arange(len(elements)) * SIGNATURE_SIZE
    unvisited_slots = np.tile(np.arange(SIGNATURE_SIZE, dtype=np.uint8), len(elements))
    unvisited_slots[table_offsets + swap_indices[active]] = 0
    for rank in range(1, SIGNATURE_SIZE):
        if not len(elements):
            break
        swap_indices, values = _draw_swaps_and_hashes(elements, rank)
        active = update_slots(
            set_indices, unvisited_slots[table_offsets + swap_indices], values
        )
        unvisited_slots[table_offsets + swap_indices] = unvisited_slots[
            table_offsets + rank
        ]
        elements, set_indices, table_offsets = (
            elements[active],
            set_indices[active],
            table_offsets[active],
        )
    return min_hashes


def choose_band_width(similarity: float) -> int:
    """Return the largest band width that meets `MAX_FALSE_NEGATIVE_RATE` for a pair at exactly `similarity`."""
    widths = range(1, SIGNATURE_SIZE + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - similarity**width) ** (SIGNATURE_SIZE // width)
        <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not valid_widths or similarity > 1:
        raise ValueError(
            f"signatures of {SIGNATURE_SIZE} slots cannot find a similarity of {similarity}"
        )
    return max(valid_widths)


def hash_bands(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` slots to an LSH bucket key. Equal values in different bands get different keys."""
    n_bands = SIGNATURE_SIZE // width
    return (
        mix64(signatures + _SALTS)[:, : n_bands * width]
        .reshape(-1, n_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )
