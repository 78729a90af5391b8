"""Test chunked BPE encoding against full-text encoding by the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveywaves.llm import bpe
from surveywaves.llm.queries import bpe_round_trip, read_table
from surveywaves.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)

WHITESPACE = [" ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "\x85", "\x1c"]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    "'s",
    "'",
    "ll",
    "the",
    "é",
    "à",
    "語",
    "😀",
    "12",
    "!",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.mark.parametrize("chunk_bytes", [3, 1024])
def test_chunked_encoding_matches_full_text_and_round_trips(
    spark, vocabulary, tokenizer, chunk_bytes
):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60))))
        for doc_id in range(400)
    ]
    rows += (
        make_edge_case_documents()
        if chunk_bytes > 100
        else make_edge_case_documents()[:-1]
    )
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, chunk_bytes)
    result_df = encoded_df.select(
        "doc_id", "n_tokens", "ids", bpe.decode_column(F.col("ids"), vocabulary)
    )
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows(
        result_df,
        [
            (doc_id, len(ids), ids, text or "")
            for (doc_id, text), ids in zip(rows, expected_ids)
        ],
    )


def test_shared_passage_at_different_offsets_is_encoded_once(spark):
    rng = random.Random(2)
    encoded_chars = spark.sparkContext.accumulator(0)
    spy_vocabulary = Vocabulary(spark)
    base_vocabulary = Vocabulary(spark)

    def count_and_encode(text: str) -> np.ndarray:
        encoded_chars.add(len(text))
        return base_vocabulary.encode(text)

    spy_vocabulary.encode, passage = count_and_encode, generate_text(rng, 8000)
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(rng, doc_id + 1)} {passage}")
            for doc_id in range(30)
        ],
    )
    assert (
        bpe.encode(docs_df, spy_vocabulary).agg(F.min("n_reused_chunks")).first()[0]
        > 20
    )
    assert len(passage) < encoded_chars.value < 4 * len(passage)


def test_fast_encoder_matches_reference_on_all_tokens_and_long_input(
    vocabulary, tokenizer
):
    texts = [
        tokenizer.decode([token_id], skip_special_tokens=False)
        for token_id in range(tokenizer.get_vocab_size())
    ]
    texts.append(" " * 1_100_000 + "x")
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert all(
        vocabulary.encode(text).tolist() == encoding.ids
        for text, encoding in zip(texts, expected)
    )
    invalid_utf8_ids = random.Random(3).choices(range(300), k=2000)
    assert vocabulary.decode(np.array(invalid_utf8_ids)) == tokenizer.decode(
        invalid_utf8_ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, vocabulary, rows):
    assert_rows(
        bpe.encode(documents(spark, rows), vocabulary),
        [(doc_id, 0, 0, []) for doc_id, _ in rows],
    )


def test_query_hashes_token_ids_and_decoded_text(spark, given_dir, tokenizer):
    def summarise_encoding(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *summarise_encoding(row.text or ""))
        for row in read_table(spark, given_dir, "documents").collect()
    ]
    assert_rows(bpe_round_trip(spark, given_dir).drop("n_reused_chunks"), expected)
