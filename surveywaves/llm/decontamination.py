"""Detect documents that are contaminated with test set items.

Items are indexed for BM25 with word trigrams as terms. Every passage of every document is used as a query, and each
retrieved item is verified by the n-gram overlap of its question and answer with the surrounding text. Words are
lowercased alphanumeric sequences, so matching is insensitive to case, punctuation and whitespace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from surveywaves.llm.arrays import range_mask, concat_ranges
from surveywaves.llm.bm25 import InvertedIndex, build_inverted_index, find_terms, search
from surveywaves.llm.frames import (
    DOC_JOIN_KEYS,
    nest_with_doc_keys,
    select_keyed_docs,
    map_texts,
    stored,
)
from surveywaves.llm.words import ALPHANUMERIC, TokenizedTexts, window_hashes

MAX_INDEX_CHARS = 8 * 2**20

# Latin-1, general and CJK punctuation, which separate words like their ASCII counterparts.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_key": pa.int64(),
        "text_key": pa.int32(),
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for retrieving an item and flagging it as leaked.

    Passages have `passage_words` words and overlap by half. An item is retrieved if a passage's BM25 score reaches
    `score_share` of the item's self-score, or the equivalent of `enough_terms` of its terms. It counts as leaked if
    both its question and answer overlap reach `min_overlap`, or if any `verbatim_words` consecutive words match.
    """

    term_words: int = 3
    passage_words: int = 128
    score_share: float = 0.25
    enough_terms: int = 8
    min_overlap: float = 0.5
    verbatim_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer`.

    The answer follows the last `Answer:`, falling back to the last question mark. A text with neither is treated as a
    continuation task, whose answer is the last quarter of its words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    split_at = F.ceil(F.size(words) * 0.75).cast("int")
    patterns = r"(?is)^(.*)\banswer *:(.*)", r"(?s)^(.*\?)(.*)"

    def extract_part(group: int, fallback_words: Column) -> Column:
        matches = [
            F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))
            for pattern in patterns
        ]
        return F.coalesce(*matches, F.array_join(fallback_words, " "))

    question = extract_part(1, F.slice(words, 1, split_at))
    answer = extract_part(2, F.slice(words, split_at + 1, F.size(words)))
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
        ALPHANUMERIC,
    )


def _iter_shards(items: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Stream items to the driver in shards of `max_chars` characters, exceeding the limit by at most one item."""
    shard, size, row_overhead = [], 0, 16
    for item in items.select("item_id", "question", "answer").toLocalIterator():
        shard.append(item)
        size += len(item.question or "") + len(item.answer or "") + row_overhead
        if size >= max_chars:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _index_shard(items: list[Row], rules: LeakRules) -> tuple:
    """Return the inverted index, the item ids, and the word hashes and bounds of all questions and answers."""
    words = _tokenize_normalized(
        pa.array(
            [part for item in items for part in (item.question, item.answer)],
            pa.string(),
        )
    )
    hashes = words.hashes()
    item_bounds = words.bounds[::2]
    positions = concat_ranges(item_bounds[:-1], item_bounds[1:] - rules.term_words + 1)
    n_terms = np.maximum(np.diff(item_bounds) - rules.term_words + 1, 1)
    min_ratios = np.minimum(rules.score_share, rules.enough_terms / n_terms)
    index = build_inverted_index(
        window_hashes(hashes, rules.term_words)[positions],
        words.owners()[positions] // 2,
        min_ratios,
    )
    return tuple(index), [item.item_id for item in items], hashes, words.bounds


def _iter_passage_queries(
    words: TokenizedTexts, hashes: np.ndarray, index: InvertedIndex, rules: LeakRules
) -> Iterator[tuple[int, list[int]]]:
    """Yield each passage's starting word offset and indexed terms, skipping passages that would have no WAND pivot."""
    positions, terms = find_terms(index, window_hashes(hashes, rules.term_words))
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    inside_text = positions + rules.term_words <= words.bounds[text_indices + 1]
    positions = positions[inside_text]
    terms = terms[inside_text]
    text_starts = words.bounds[text_indices[inside_text]]
    stride = rules.passage_words // 2
    later_starts = positions - (positions - text_starts) % stride
    all_starts = np.append(later_starts, np.maximum(later_starts - stride, text_starts))
    starts, terms = np.divmod(
        np.unique(all_starts * len(index.terms) + np.tile(terms, 2)), len(index.terms)
    )
    group_starts = np.flatnonzero(np.diff(starts, prepend=-1))
    group_ends = np.append(group_starts[1:], len(starts))
    for passage in np.flatnonzero(
        np.add.reduceat(index.term_max[terms], group_starts) >= 1
    ):
        yield int(starts[group_starts[passage]]), terms[
            group_starts[passage] : group_ends[passage]
        ].tolist()


def _ngram_overlap(part: np.ndarray, region: np.ndarray, n: int) -> float:
    """Return the fraction of words in `part` covered by an n-gram that also occurs in `region`."""
    part_ngrams, region_ngrams = (
        window_hashes(words, n)[: max(len(words) - n + 1, 0)]
        for words in (part, region)
    )
    match_starts = np.flatnonzero(np.isin(part_ngrams, region_ngrams))
    return float(range_mask(match_starts, match_starts + n, len(part)).mean())


def _verify_leak(
    question: np.ndarray, answer: np.ndarray, region: np.ndarray, rules: LeakRules
) -> dict:
    overlaps = {
        name: _ngram_overlap(part, region, min(rules.term_words, len(part)))
        for name, part in (("question_overlap", question), ("answer_overlap", answer))
        if len(part)
    }
    has_min_overlap = min(overlaps.values()) >= rules.min_overlap
    return {
        **overlaps,
        "leaked": has_min_overlap
        or _ngram_overlap(np.append(question, answer), region, rules.verbatim_words)
        > 0,
    }


def _match_batch(
    batch: pa.RecordBatch, shard: Broadcast, rules: LeakRules
) -> pa.RecordBatch:
    arrays, item_ids, item_words, part_bounds = shard.value
    index = InvertedIndex(*arrays)
    words = _tokenize_normalized(batch["text"])
    hashes = words.hashes()
    retrieved = defaultdict(dict)
    for start, terms in _iter_passage_queries(words, hashes, index, rules):
        text_idx = int(np.searchsorted(words.bounds, start, "right")) - 1
        for item_idx, score in search(index, terms):
            retrieved[text_idx, item_idx][start] = score

    matches = []
    for (text_idx, item_idx), scores in retrieved.items():
        starts = np.array(list(scores))
        margin = rules.passage_words // 2
        region_bounds = np.clip(
            [starts - margin, starts + rules.passage_words + margin],
            *words.bounds[text_idx : text_idx + 2],
        )
        question, answer = (
            item_words[start:end]
            for start, end in pairwise(part_bounds[2 * item_idx : 2 * item_idx + 3])
        )
        match = {
            name: batch[name][text_idx].as_py() for name in (*DOC_JOIN_KEYS, "doc_id")
        }
        match |= {"item_id": item_ids[item_idx], "bm25": max(scores.values())}
        matches.append(
            match
            | _verify_leak(
                question,
                answer,
                hashes[np.unique(concat_ranges(*region_bounds))],
                rules,
            )
        )
    return pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return all retrieved pairs: `doc_id`, `item_id`, `bm25`, `question_overlap`, `answer_overlap` and `leaked`.

    `items` has `item_id`, `question` and `answer`. A null or empty part has a null overlap and does not have to match.
    Items and documents with fewer words than a term never match. The index is broadcast to avoid shuffling the
    corpus, and a test set larger than `max_index_chars` is indexed and searched one bounded shard at a time.
    """
    spark = docs.sparkSession
    schema = from_arrow_schema(_MATCHES_SCHEMA)
    shard_matches = []
    for shard_items in _iter_shards(items, max_index_chars):
        shard = spark.sparkContext.broadcast(_index_shard(shard_items, rules))
        match_fn = partial(_match_batch, shard=shard, rules=rules)
        shard_matches.append(
            stored(
                map_texts(select_keyed_docs(docs), match_fn, schema.toDDL()),
                "benchmark-matches",
            )
        )
        shard.unpersist()
    return (
        reduce(DataFrame.unionByName, shard_matches)
        if shard_matches
        else spark.createDataFrame([], schema)
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, `n_leaked` item count and top-scoring leaked item.

    That item's `item_id`, `bm25` and overlaps are null for a clean document; ties are broken by the smallest `item_id`.
    Null or empty texts are clean, as are all texts if there are no items. Long texts are searched in full.
    Duplicate rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    top_match = F.min(
        F.struct(
            -F.col("bm25"), "item_id", "bm25", "question_overlap", "answer_overlap"
        )
    ).alias("top")
    n_items = F.size(F.collect_set(F.struct("item_id"))).cast("long").alias("n")
    leaks = (
        find_matches(docs, items, rules)
        .where("leaked")
        .groupBy(DOC_JOIN_KEYS)
        .agg(top_match, n_items)
    )
    return (
        select_keyed_docs(docs)
        .join(leaks, DOC_JOIN_KEYS, "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_leaked"),
            *(
                f"top.{name}"
                for name in ("item_id", "bm25", "question_overlap", "answer_overlap")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        find_matches(docs, items, rules).where("leaked").select(DOC_JOIN_KEYS)
    )
    return (
        nest_with_doc_keys(docs)
        .join(contaminated_keys, DOC_JOIN_KEYS, "left_anti")
        .select("row.*")
    )
