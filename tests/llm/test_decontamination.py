"""Test block-max WAND against brute-force scoring, and detection of injected leaks. Benchmark items are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from surveywaves.llm import bm25
from surveywaves.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_matches,
    split_items,
)
from surveywaves.llm.queries import benchmark_decontamination, read_table
from surveywaves.session import create_local_dataframe
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def test_search_returns_exactly_the_items_meeting_their_threshold(monkeypatch):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", 4)
    rng = random.Random(1)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    items = [
        Counter(rng.choices(range(60), zipf_weights, k=rng.randint(3, 25)))
        for _ in range(300)
    ]
    doc_freqs = Counter(term for item in items for term in item)
    mean_length = np.mean([item.total() for item in items])

    def score_item(item: Counter, query) -> float:
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * item.total() / mean_length)
        idf = {
            term: math.log(
                1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query
        }
        return sum(
            idf[term] * item[term] * (bm25.K1 + 1) / (item[term] + length_norm)
            for term in query
        )

    item_ids, terms = np.array(
        [
            (item_id, term)
            for item_id, item in enumerate(items)
            for term in item.elements()
        ]
    ).T
    index = bm25.build_inverted_index(
        terms.astype(np.uint64), item_ids, np.full(len(items), 0.6)
    )
    n_matches = 0
    for query_length in range(40):
        query = rng.sample(range(70), query_length)
        matches = dict(
            bm25.search(index, bm25.find_terms(index, np.array(query, np.uint64))[1])
        )
        scores = [score_item(item, query) for item in items]
        expected = {
            item_id: scores[item_id]
            for item_id, item in enumerate(items)
            if scores[item_id] >= 0.6 * score_item(item, item)
        }
        assert matches == pytest.approx(expected)
        n_matches += len(matches)
    assert n_matches > 200


def test_detects_obfuscated_leaks_without_false_positives(spark):
    rng = random.Random(2)
    question = "Which river runs through the old town of Élan Vale?"
    answer = "The Little Mirrow"
    essay = words(rng, 400)
    items = [
        (1, question, answer),
        (2, " ".join(essay[:300]), " ".join(essay[300:])),
        (3, None, None),
        (4, "ka", ""),
    ]
    edited_essay = [
        f"{word}x" if position % 9 == 0 else word for position, word in enumerate(essay)
    ]
    leaked_texts = [
        *(
            f"{generate_text(rng, prefix_length)} {question} {answer}. {generate_text(rng, 70)}"
            for prefix_length in range(50, 135, 6)
        ),
        "Q: “WHICH river\nruns through the old-town of élan vale”… A: the little  Mirrow!",
        f"{generate_text(rng, 100_000)} {question} {answer}",
        " ".join(edited_essay),
        f"{generate_text(rng, 90)} {' '.join(essay[100:113])} {generate_text(rng, 90)}",
    ]
    clean_texts = [
        f"{question} Nobody knows.",
        f"{answer} is lovely.",
        *map(" ".join, [rng.sample(essay, 400), essay[:12]]),
    ]
    rows = list(enumerate(leaked_texts + clean_texts)) + make_edge_case_documents()
    docs_df = documents(spark, rows)
    items_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    report_df = contamination_report(docs_df, items_df).select("doc_id", "contaminated")
    assert_rows(report_df, [(doc_id, text in leaked_texts) for doc_id, text in rows])
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text", "row"),
        [(*row, "mine") for row in rows if row[1] not in leaked_texts],
    )


def test_results_are_unaffected_by_sharding_duplicates_and_ties(spark):
    rng = random.Random(3)
    items = [
        (item_id, generate_text(rng, 20), generate_text(rng, 6)) for item_id in range(6)
    ]
    rows = [(item_id, f"{question} {answer}") for item_id, question, answer in items]
    items_df = create_local_dataframe(
        spark, [*items, items[0], (9, *items[0][1:])], ITEMS_SCHEMA
    )
    sharded_matches_df = find_matches(
        documents(spark, rows), items_df, max_index_chars=500
    ).filter("leaked")
    assert_rows(
        sharded_matches_df.select("doc_id", "item_id").distinct(),
        [*((item_id, item_id) for item_id in range(6)), (0, 9)],
    )
    report_df = contamination_report(documents(spark, [rows[0]] * 2), items_df).drop(
        "bm25"
    )
    assert_rows(report_df, [(0, True, 2, 0, 1.0, 1.0)] * 2)


@pytest.mark.parametrize("items", [[], [(None, None, "two words")]])
def test_handles_empty_index_and_empty_corpus(spark, items):
    items_df = create_local_dataframe(spark, items, ITEMS_SCHEMA)
    assert_rows(
        contamination_report(documents(spark, [(1, "two words more")]), items_df),
        [(1, False, 0, *[None] * 4)],
    )
    assert contamination_report(
        documents(spark, []),
        create_local_dataframe(spark, [(1, "a b c", "d")], ITEMS_SCHEMA),
    ).isEmpty()


def test_splits_items_into_question_and_answer(spark):
    rows = [
        (1, "Why? Say.\nANSWER: So"),
        (2, "Who? What? That"),
        (3, "a b\nc d"),
        (4, None),
    ]
    expected = [
        (1, "Why? Say.\n", " So"),
        (2, "Who? What?", " That"),
        (3, "a b c", "d"),
        (4, "", ""),
    ]
    assert_rows(
        split_items(create_local_dataframe(spark, rows, "item_id long, text string")),
        expected,
    )


def test_query_flags_documents_sharing_a_10_gram_with_benchmark(spark, given_dir):
    def extract_ngrams(text: str | None) -> set:
        tokens = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(tokens[start:] for start in range(10))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in read_table(spark, given_dir, "benchmark").collect()
        )
    )
    docs = read_table(spark, given_dir, "documents").collect()
    expected = [
        (row.doc_id, bool(extract_ngrams(row.text) & benchmark_ngrams)) for row in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_decontamination(spark, given_dir).select("doc_id", "contaminated"),
        expected,
    )
