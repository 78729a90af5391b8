"""Find and remove duplicate passages in a corpus by doubling the window length at each level.

A window of words can only repeat if every shorter window inside it repeats. So the first level compares all short
windows, and each later level compares windows twice as long, but only inside the remaining candidate spans. Texts
without a candidate span are dropped, and the search ends when none is left or the target length is reached.

Each window is shuffled as its hash and its position in a batch of texts, packed into one row of arrays per batch and
bucket. The number of buckets scales with the text size, so a bucket always fits in a task. The positions of duplicate
windows are then grouped by batch and converted to spans using the batch's directory of document offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import (
    range_mask,
    flat,
    to_list_array,
    offsets,
    concat_ranges,
    find_duplicates,
    sizes,
)
from surveywaves.llm.frames import DOC_JOIN_KEYS, select_keyed_docs, map_texts, stored
from surveywaves.llm.words import TokenizedTexts, window_hashes

BUCKET_TEXT_BYTES = 8 * 2**20

_BATCH_TEXT_BYTES = 2 * 2**20
# Above this limit, each task processes several buckets sequentially.
_MAX_TASKS = 100_000
_POSITIONS_SCHEMA = "batch binary, directory array<struct<doc_key long, text_key int, origin long>>, places array<int>"
_SPANS_SCHEMA = "doc_key long, text_key int, starts array<int>, ends array<int>"


def _span_bounds(
    batch: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return span starts and ends as word offsets in the batch. Before the first level, each text is one span."""
    if "starts" not in batch.schema.names:
        return words.bounds[:-1], words.bounds[1:]
    doc_offsets = np.repeat(words.bounds[:-1], sizes(batch["starts"]))
    return doc_offsets + flat(batch["starts"]), doc_offsets + flat(batch["ends"])


def _hash_candidate_windows(
    batch: pa.RecordBatch, length: int, n_buckets: int, hash_type: type
) -> pa.RecordBatch:
    """Return one row of window positions and hashes per bucket. The first row also holds the batch's directory."""
    words = TokenizedTexts(batch["text"])
    keys = [batch[name].to_numpy() for name in DOC_JOIN_KEYS]
    starts, ends = _span_bounds(batch, words)
    positions, word_hashes = concat_ranges(starts, ends - length + 1), words.hashes()
    hashes, bucket_hashes = (
        window_hashes(word_hashes, length, seed)[positions] for seed in (0, 1)
    )
    batch_id = xxhash.xxh3_128_digest(b"".join(key.tobytes() for key in keys))

    # To avoid skew, duplicates within the batch are matched in a salted bucket, and only one representative goes to
    # the unsalted bucket. Even a very frequent passage therefore adds only one entry per batch to that bucket.
    duplicates, representatives = find_duplicates(hashes)
    positions, hashes, bucket_hashes = (
        np.append(values, values[representatives])
        for values in (positions, hashes, bucket_hashes)
    )
    bucket_hashes[duplicates] += np.frombuffer(batch_id, np.uint64, 1)

    buckets = (bucket_hashes % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    bounds = np.append(bucket_starts, len(order))
    directory = pa.StructArray.from_arrays(
        [*keys, words.bounds[:-1]], [*DOC_JOIN_KEYS, "origin"]
    )
    return pa.record_batch(
        {
            "batch": pa.repeat(batch_id, len(bucket_starts)),
            "directory": to_list_array(np.sign(bounds) * len(directory), directory),
            "places": to_list_array(bounds, positions[order].astype(np.int32)),
            "hashes": to_list_array(bounds, hashes[order].astype(hash_type)),
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
        }
    )


def _find_duplicate_positions(bucket: pa.Table) -> pa.Table:
    """Return the positions of a bucket's duplicate windows, passing the directories through."""
    duplicates = np.sort(find_duplicates(flat(bucket["hashes"]))[0])
    bounds = np.searchsorted(duplicates, offsets(sizes(bucket["places"])))
    positions = to_list_array(bounds, flat(bucket["places"])[duplicates])
    result = bucket.select(["batch", "directory"]).append_column("places", positions)
    return result.filter(np.diff(bounds) + sizes(bucket["directory"]) > 0)


def _merge_into_spans(batch: pa.Table, length: int, min_words: int) -> pa.Table:
    """Merge consecutive windows into spans, and return those of at least `min_words` words, grouped by document."""
    directory = batch["directory"][sizes(batch["directory"]).argmax()].values
    doc_offsets = directory.field("origin").to_numpy()
    positions = np.sort(flat(batch["places"]))
    doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
    starts = (positions - doc_offsets[doc_indices]).astype(np.int32)
    is_span_start = (np.diff(positions, prepend=0) > 1) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    doc_indices, starts, ends = (
        doc_indices[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + length,
    )
    meets_min_length = ends - starts >= min_words
    unique_doc_indices, n_spans = np.unique(
        doc_indices[meets_min_length], return_counts=True
    )
    keys = {
        name: directory.field(name).take(unique_doc_indices) for name in DOC_JOIN_KEYS
    }
    bounds = offsets(n_spans)
    return pa.table(
        {
            **keys,
            "starts": to_list_array(bounds, starts[meets_min_length]),
            "ends": to_list_array(bounds, ends[meets_min_length]),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, n_buckets: int, length: int, min_words: int
) -> DataFrame:
    """Find one level's spans. Below `min_words`, 32-bit hashes suffice because a collision only adds a candidate."""
    hash_type, sql_type = (
        (np.int32, "int") if length < min_words else (np.int64, "long")
    )
    hash_windows = partial(
        _hash_candidate_windows, length=length, n_buckets=n_buckets, hash_type=hash_type
    )
    # A retried task must produce the same batches, so its row order must be deterministic.
    sorted_texts = texts.sortWithinPartitions(*DOC_JOIN_KEYS)
    windows = map_texts(
        sorted_texts,
        hash_windows,
        f"{_POSITIONS_SCHEMA}, hashes array<{sql_type}>, bucket int",
        _BATCH_TEXT_BYTES,
    )
    buckets = windows.repartitionById(min(n_buckets, _MAX_TASKS), "bucket").groupBy(
        "bucket"
    )
    positions = buckets.applyInArrow(_find_duplicate_positions, _POSITIONS_SCHEMA)
    spans = positions.groupBy("batch").applyInArrow(
        lambda batch: _merge_into_spans(batch, length, min_words), _SPANS_SCHEMA
    )
    return spans.dropDuplicates(DOC_JOIN_KEYS)


def _with_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Attach spans with a shuffle hash join, to avoid sorting texts or broadcasting spans that grow with the corpus."""
    return texts.drop("starts", "ends").join(
        spans.hint("shuffle_hash"), DOC_JOIN_KEYS, how
    )


def _iter_spans_by_level(
    docs: DataFrame, first_length: int, min_words: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length and its repeated spans, doubling from `min_words` until no candidates remain."""
    if min(first_length, min_words) < 1:
        raise ValueError("a window needs at least one word")
    length = min(first_length, min_words)
    texts = select_keyed_docs(docs).drop("doc_id")
    while n_bytes := texts.agg(F.sum(F.octet_length("text"))).first()[0]:
        n_buckets = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_bytes // BUCKET_TEXT_BYTES,
        )
        spans = stored(
            _find_repeated_spans(texts, n_buckets, length, min_words), "repeated-spans"
        )
        if length >= min_words:
            yield length, spans
        texts = stored(_with_spans(texts, spans, "inner"), "candidate-texts")
        length = min(2 * length, min_words) if length < min_words else 2 * length


def repeated_spans(
    docs: DataFrame, min_words: int = 35, first_length: int = 9
) -> DataFrame:
    """Return repeated spans as `doc_id`, `window_words`, `first_word` and `end_word` (zero-based, end exclusive).

    In a span, every window of `window_words` words also occurs elsewhere. That length starts at `min_words` and
    doubles until no candidates remain. Nulls, duplicate rows and short texts are handled as in `remove_repeats`.
    """
    empty_spans = docs.sparkSession.createDataFrame(
        [], f"{_SPANS_SCHEMA}, window_words int"
    )
    levels = [
        spans.withColumn("window_words", F.lit(n))
        for n, spans in _iter_spans_by_level(docs, first_length, min_words)
    ]
    doc_spans = (
        select_keyed_docs(docs)
        .drop("text")
        .join(reduce(DataFrame.unionByName, levels, empty_spans), DOC_JOIN_KEYS)
    )
    bounds = F.inline(F.arrays_zip("starts", "ends")).alias("first_word", "end_word")
    return doc_spans.select("doc_id", "window_words", bounds)


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(batch["text"])
    retained_indices = np.flatnonzero(
        ~range_mask(*_span_bounds(batch, words), len(words))
    )
    n_removed = words.counts - np.diff(np.searchsorted(retained_indices, words.bounds))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "text": words.joined(retained_indices),
        }
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every word inside a window of `min_words` words that also occurs at another position in any document.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by single spaces) per input row.
    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, so no tie-break is needed.
    Null text is treated as empty, and a text shorter than a window keeps all its words. Every row is a separate
    document, even with a null or duplicate id, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input produces empty output.
    """
    _, spans = next(
        _iter_spans_by_level(docs, first_length, min_words),
        (0, docs.sparkSession.createDataFrame([], _SPANS_SCHEMA)),
    )
    docs_with_spans = _with_spans(select_keyed_docs(docs), spans, "left")
    return map_texts(
        docs_with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )
