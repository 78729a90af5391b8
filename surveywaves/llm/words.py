"""Tokenize a batch of texts and hash its words without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from surveywaves.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    to_list_array,
    mix64,
    to_utf8_buffer,
)

# Byte masks: lookup tables that mark which byte values can be part of a word.
NON_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC = bytes(value > 127 or bytes([value]).isalnum() for value in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def flags(data: bytes, byte_mask: bytes) -> np.ndarray:
    """Return a boolean array marking the bytes of `data` whose values are set in `byte_mask`."""
    return np.frombuffer(data.translate(byte_mask), bool)


def window_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of `length` values, wrapping at the end. Different seeds give independent hashes."""
    multiplier = GOLDEN_RATIO_64 + np.uint64(2 * seed)
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes * multiplier + np.roll(hashes, -step))
        current_length += step
    return hashes


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    Text `i` is `data[text_bounds[i]:text_bounds[i + 1] - 1]` and contains words `bounds[i]` to `bounds[i + 1] - 1`.
    Word `j` is `data[starts[j]:ends[j]]`.
    """

    def __init__(self, texts: pa.Array, byte_mask: bytes = NON_SPACE) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_bounds = to_utf8_buffer(terminated_texts)
        self._edges = np.flatnonzero(
            np.diff(flags(self.data, byte_mask), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            block = (
                blocks[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(
                hashes[pending_indices] * GOLDEN_RATIO_64 + block
            )
            pending_indices = pending_indices[remaining_bytes > 8]
        for word_index in pending_indices:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def joined(self, word_indices: np.ndarray) -> pa.Array:
        """Rebuild each text from the words at `word_indices` (in ascending order), joined by single spaces."""
        edges = np.append(self._edges, len(self.data)).astype(np.int32)
        words_and_separators = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        return pc.binary_join(
            to_list_array(
                np.searchsorted(word_indices, self.bounds),
                words_and_separators.take(2 * word_indices),
            ),
            " ",
        )
