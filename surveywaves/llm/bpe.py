"""Encode a corpus with byte-level BPE, deduplicating chunks so that each shared chunk is encoded only once.

1. A rolling hash splits every text into content-defined chunks. A boundary depends only on the nearby bytes, so
   copies of a passage produce the same chunks at any offset.
2. Chunks that occur more than once in the corpus are encoded once, and their ids are joined to every occurrence.
3. The remaining chunks are encoded per document. A boundary may fall inside a word, so the text around it is
   retokenized, out to the nearest offsets where the chunks' tokens exactly match those of the unchunked text.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    to_list_array,
    offsets,
    iter_list_rows,
    to_utf8_buffer,
)
from surveywaves.llm.frames import DOC_JOIN_KEYS, select_keyed_docs, map_texts, stored
from surveywaves.llm.vocabulary import Vocabulary
from surveywaves.llm.words import NON_SPACE, flags

CHUNK_BYTES = 1024

_COUNTS_SCHEMA = "doc_id long, n_tokens long, n_reused_chunks long"
_NO_IDS = np.empty(0, np.uint32)
_WHITESPACE_END_BYTES = {
    chr(code_point).encode()[-1]
    for code_point in range(0x3001)
    if chr(code_point).isspace()
}
_NON_WHITESPACE_END_TABLE = bytes(
    value not in _WHITESPACE_END_BYTES for value in range(256)
)


def find_chunk_bounds(
    data: bytes, text_bounds: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk boundaries: between texts, and before characters where the next eight bytes have a small hash."""
    bounds = np.flatnonzero(
        sliding_uint64_view(data) * GOLDEN_RATIO_64
        <= np.uint64((2**64 - 1) // chunk_bytes)
    )
    is_char_start = np.frombuffer(data, np.uint8)[bounds] >> 6 != 0b10
    inside_text = (
        bounds + 8 <= text_bounds[np.searchsorted(text_bounds, bounds, "right")]
    )
    bounds = np.union1d(bounds[is_char_start & inside_text], text_bounds)
    return np.union1d(
        bounds[np.diff(bounds, prepend=0) >= chunk_bytes // 16], text_bounds
    )


def _fingerprint_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> pa.RecordBatch:
    data, text_bounds = to_utf8_buffer(batch["text"])
    chunk_bounds = find_chunk_bounds(data, text_bounds, chunk_bytes)
    row_indices = np.searchsorted(text_bounds, chunk_bounds[:-1], "right") - 1
    fingerprints = [
        xxhash.xxh3_128_digest(data[start:end])
        for start, end in pairwise(chunk_bounds.tolist())
    ]
    columns = {name: batch[name].take(row_indices) for name in DOC_JOIN_KEYS}
    columns |= {
        "start": chunk_bounds[:-1] - text_bounds[row_indices],
        "end": chunk_bounds[1:] - text_bounds[row_indices],
    }
    return pa.record_batch({**columns, "chunk": pa.array(fingerprints, pa.binary())})


def _compress(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compress texts before the shuffle, because the shuffle codec only reduces prose to two thirds of its size."""
    compressed = map(
        zstandard.ZstdCompressor(level=1).compress,
        batch["text"].cast(pa.binary()).to_pylist(),
    )
    return batch.drop_columns("text").append_column(
        "text", pa.array(compressed, pa.binary())
    )


def _decompress(batch: pa.RecordBatch) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist()))


def _encode_owned_chunks(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> pa.RecordBatch:
    encoded = {
        span["chunk"]: vocabulary.encode(
            text[span["start"] : span["end"]].decode()
        ).tobytes()
        for text, spans in zip(_decompress(batch), batch["owned"].to_pylist())
        for span in spans
    }
    return pa.record_batch({"chunk": list(encoded), "ids": list(encoded.values())})


def _encode_shared_chunks(
    chunks: DataFrame, compressed: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode the first occurrence of each duplicate chunk, and collect these chunks' `start` and `ids` per document."""
    first_span = F.min(F.struct(*DOC_JOIN_KEYS, "start", "end")).alias("first")
    shared = (
        chunks.groupBy("chunk")
        .agg(first_span, F.count("*").alias("n"))
        .filter("n > 1")
        .select("chunk", "first.*")
    )
    owners = shared.groupBy(DOC_JOIN_KEYS).agg(
        F.collect_list(F.struct("chunk", "start", "end")).alias("owned")
    )
    encode_fn = partial(_encode_owned_chunks, vocabulary=vocabulary)
    encoded = stored(
        map_texts(
            compressed.join(owners, DOC_JOIN_KEYS),
            encode_fn,
            "chunk binary, ids binary",
        ),
        "chunk-ids",
    )
    return (
        chunks.join(encoded, "chunk")
        .groupBy(DOC_JOIN_KEYS)
        .agg(F.collect_set(F.struct("start", "ids")).alias("reused"))
    )


def _retokenize_boundaries(
    ids: np.ndarray,
    data: bytes,
    chunk_bounds: np.ndarray,
    text_bounds: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Retokenize around each chunk boundary so that the tokens match those of the unchunked text.

    BPE restarts wherever whitespace follows non-whitespace, regardless of context. Tokens between two such offsets
    in the same chunk are already correct, so only the spans that contain a chunk boundary are re-encoded.
    """
    is_safe_split = np.zeros(len(data) + 1, bool)
    is_safe_split[1:-1] = (
        flags(data, _NON_WHITESPACE_END_TABLE)[:-1] & ~flags(data, NON_SPACE)[1:]
    )
    is_safe_split[text_bounds] = True
    safe_splits = np.flatnonzero(is_safe_split)
    next_indices = np.unique(
        np.searchsorted(safe_splits, chunk_bounds[~is_safe_split[chunk_bounds]])
    )
    spans = np.column_stack([safe_splits[next_indices - 1], safe_splits[next_indices]])
    segments = np.split(
        ids, np.searchsorted(vocabulary.byte_bounds(ids), spans.ravel())
    )
    segments[1::2] = [
        vocabulary.encode(data[start:end].decode()) for start, end in spans.tolist()
    ]
    return np.concatenate(segments)


def _assemble_token_ids(
    batch: pa.RecordBatch, vocabulary: Vocabulary, chunk_bytes: int
) -> pa.RecordBatch:
    texts = _decompress(batch)
    reused = [chunks or [] for chunks in batch["reused"].to_pylist()]
    data = b"".join(texts)
    text_bounds = offsets([len(text) for text in texts])
    ids_by_offset = {
        text_start + chunk["start"]: np.frombuffer(chunk["ids"], np.uint32)
        for text_start, chunks in zip(text_bounds.tolist(), reused)
        for chunk in chunks
    }
    chunk_bounds = find_chunk_bounds(data, text_bounds, chunk_bytes)
    encoded_chunks = [
        (
            ids_by_offset[start]
            if start in ids_by_offset
            else vocabulary.encode(data[start:end].decode())
        )
        for start, end in pairwise(chunk_bounds.tolist())
    ]
    ids = _retokenize_boundaries(
        np.concatenate([_NO_IDS, *encoded_chunks]),
        data,
        chunk_bounds,
        text_bounds,
        vocabulary,
    )
    bounds = np.searchsorted(vocabulary.byte_bounds(ids), text_bounds)
    counts = {
        "n_tokens": np.diff(bounds),
        "n_reused_chunks": [len(chunks) for chunks in reused],
    }
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            **counts,
            "ids": to_list_array(bounds, ids.view(np.int32)),
        }
    )


def _with_reused_chunks(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int
) -> DataFrame:
    """Return each document's compressed `text`, with the token ids of its shared chunks in `reused`."""
    texts = select_keyed_docs(docs)
    fingerprint_fn = partial(_fingerprint_chunks, chunk_bytes=chunk_bytes)
    chunks = map_texts(
        texts,
        fingerprint_fn,
        "doc_key long, text_key int, start long, end long, chunk binary",
    )
    compressed = map_texts(
        texts, _compress, "doc_key long, text_key int, doc_id long, text binary"
    )
    reused = stored(
        _encode_shared_chunks(stored(chunks, "chunk-places"), compressed, vocabulary),
        "reused-chunks",
    )
    return compressed.join(reused, DOC_JOIN_KEYS, "left")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Encode each text and return `doc_id`, `n_tokens`, `n_reused_chunks` and `ids`, one row per input row.

    The ids are independent of `chunk_bytes`, the average chunk size. Null or empty texts produce no ids, and long
    texts are never truncated. Duplicate rows and null document ids are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    assemble_fn = partial(
        _assemble_token_ids, vocabulary=vocabulary, chunk_bytes=chunk_bytes
    )
    return map_texts(
        _with_reused_chunks(docs, vocabulary, chunk_bytes),
        assemble_fn,
        f"{_COUNTS_SCHEMA}, ids array<int>",
    )


def _decode_batch(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    return pa.array(map(vocabulary.decode, iter_list_rows(ids)), pa.string())


def decode_column(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text, including special tokens. Null decodes to an empty string."""

    def decode_ids(batch: pa.Array) -> pa.Array:
        return _decode_batch(batch, vocabulary)

    return F.arrow_udf(decode_ids, "string")(ids)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like `encode`, but pack `ids` as little-endian 32-bit integers and add the decoded `text`.

    Encoding and decoding share one Python worker, whereas `encode` followed by `decode_column` needs two per task.
    """

    def encode_and_decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = _assemble_token_ids(batch, vocabulary, chunk_bytes)
        packed = pa.array(
            [ids.astype("<u4").tobytes() for ids in iter_list_rows(encoded["ids"])],
            pa.binary(),
        )
        text = _decode_batch(encoded["ids"], vocabulary)
        return (
            encoded.drop_columns("ids")
            .append_column("ids", packed)
            .append_column("text", text)
        )

    schema = f"{_COUNTS_SCHEMA}, ids binary, text string"
    return map_texts(
        _with_reused_chunks(docs, vocabulary, chunk_bytes), encode_and_decode, schema
    )
