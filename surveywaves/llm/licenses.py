"""Detect license notices and SPDX tags in a single Aho-Corasick pass over each text's words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from surveywaves.llm.frames import map_texts, sanitized_text
from surveywaves.llm.license_expressions import evaluate, lookup_license_terms
from surveywaves.llm.words import ALPHANUMERIC, TokenizedTexts

# Lowercase names of the most common licenses, mapped to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Additional license names and boilerplate phrases from notices.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"

_EXPRESSION_PATTERN = re.compile(rb"[ \t]*:((?:[ \t()]|[a-z0-9][a-z0-9.+-]*)*)")
_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "labels": pa.list_(pa.string())}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "score": pa.float64(),
    }
)


def _build_automaton(phrases: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _iter_phrase_matches(
    automaton: ahocorasick.Automaton, joined_words: str
) -> Iterator[tuple[int, str]]:
    """Yield (last word index, phrase) for every match, including overlapping matches."""
    text, offset, n_spaces = f" {joined_words} ", 0, 0
    for match_end, phrase in automaton.iter(text):
        n_spaces += text.count(" ", offset, match_end)
        offset = match_end
        yield n_spaces - 1, phrase


def _scan(batch: pa.RecordBatch, phrases: dict[str, str]) -> pa.RecordBatch:
    automaton = _build_automaton([*phrases, SPDX_TAG])
    terms_by_label = {label: lookup_license_terms(label) for label in phrases.values()}
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC)
    all_notices, scores = [], []
    for text_start, text in zip(
        words.bounds, words.joined(np.arange(len(words))).to_pylist()
    ):
        notices, score, expression_end = [], 0.0, 0
        for last_word_idx, phrase in _iter_phrase_matches(automaton, text):
            end = words.ends[text_start + last_word_idx]
            if phrase != SPDX_TAG:
                labels = [phrases[phrase]]
                # A name inside an SPDX expression was already scored with it, and may be only one of several options.
                restriction = (
                    terms_by_label[phrases[phrase]].restriction
                    if end > expression_end
                    else 0.0
                )
            elif expression := _EXPRESSION_PATTERN.match(words.data, end):
                labels, restriction = evaluate(expression[1].decode())
                expression_end = expression.end()
            else:
                continue
            notices.append(
                {
                    "word": last_word_idx - phrase.count(" "),
                    "phrase": phrase,
                    "labels": sorted(labels),
                }
            )
            score = max(score, restriction)
        all_notices.append(notices)
        scores.append(score)
    return pa.record_batch(
        [batch["doc_id"], words.counts, all_notices, scores], schema=_RESULT_SCHEMA
    )


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Scan for license notices and return each input row's `doc_id`, `n_words`, `notices` and `score`.

    Words are sequences of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A notice has the
    zero-based index of its first `word`, its `phrase` and its `labels`; an SPDX tag gets the labels of its expression.
    `phrases` replaces the built-in phrases. All notices apply, so the score is their maximum restriction, from 0
    (unrestricted or no notices) to 1 (all rights reserved). Null texts are treated as empty, and long texts are
    scanned in full. Duplicate rows get identical results. Other columns are ignored, and empty input produces empty
    output.
    """
    scan_fn = partial(
        _scan, phrases=LICENSE_NAMES | NOTICE_PHRASES if phrases is None else phrases
    )
    return map_texts(
        docs.select("doc_id", sanitized_text().alias("text")),
        scan_fn,
        from_arrow_schema(_RESULT_SCHEMA).toDDL(),
    )
