"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the n + 1 offsets that delimit n consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, end). Ranges with end < start are treated as empty."""
    lengths = np.maximum(ends - starts, 0)
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true within any of the ranges [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all occurrences of duplicated values, and one representative index for each such value."""
    sort_order = np.argsort(values)
    sorted_values = values[sort_order]
    equals_previous = np.concatenate(
        [[False], sorted_values[1:] == sorted_values[:-1], [False]]
    )[: len(values) + 1]
    return (
        sort_order[equals_previous[1:] | equals_previous[:-1]],
        sort_order[equals_previous[1:] & ~equals_previous[:-1]],
    )


def to_list_array(
    list_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column. Null lists have length 0."""
    return pc.list_value_length(column).fill_null(0).to_numpy()


def iter_list_rows(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each row of a list column as a NumPy array."""
    values = flat(column)
    return (
        values[start:end] for start, end in pairwise(offsets(sizes(column)).tolist())
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the byte offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        bytes(memoryview(data_buffer or b"")[byte_offsets[0] : byte_offsets[-1]]),
        byte_offsets - byte_offsets[0],
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a little-endian uint64 view of the 8-byte window at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about `target_bytes` to limit per-task memory usage."""
    row_overhead = 256
    row_offsets = offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead
    )[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // target_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )
