"""Test licence expression precedence against a Python reference, and notice detection on hand-labelled synthetic texts."""

from __future__ import annotations

import random

import pytest

from surveywaves.llm.license_expressions import evaluate
from surveywaves.llm.licenses import scan_licenses
from surveywaves.llm.queries import license_scan
from surveywaves.llm.statements import LICENSE_NAME_POSITIONS_SQL
from tests.llm.corpus import (
    assert_matches_sql,
    assert_rows,
    documents,
    make_edge_case_documents,
)


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", "mit", 0.1),
        ("MIT OR GPL-3.0-or-later AND AGPL-3.0", "agpl gpl mit", 0.1),
        ("(MIT or GPL-2.0+) and LGPLv3", "gpl lgpl mit", 0.5),
        ("Apache-2.0 AND GPL-2.0 WITH Classpath-exception-2.0", "apache gpl", 0.525),
        ("CC-BY-NC-SA-4.0 OR Mitre-1.0", "cc-by-nc unknown", 0.9),
        ("(" * 5000 + "BSD-3-Clause" + ")" * 5000, "bsd", 0.1),
    ],
    ids=range(6),
)
def test_evaluates_expression_labels_and_restriction(expression, labels, restriction):
    assert evaluate(expression) == (set(labels.split()), pytest.approx(restriction))


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "MIT) OR (ISC", "MIT ISC", "()"],
)
def test_malformed_expression_evaluates_to_unknown(expression):
    assert evaluate(expression).labels == {"unknown"}


def test_evaluates_random_expressions_with_minimal_parentheses():
    rng = random.Random(1)
    license_scores = {
        "CC0-1.0": 0.0,
        "MIT": 0.1,
        "MPL-2.0": 0.4,
        "GPL-3.0": 0.7,
        "AGPL-3.0": 0.8,
    }

    def generate_expression(
        depth: int, parent_is_and: bool = False
    ) -> tuple[str, float]:
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(list(license_scores.items()))
        is_and = rng.random() < 0.5
        (left, left_score), (right, right_score) = generate_expression(
            depth - 1, is_and
        ), generate_expression(depth - 1, is_and)
        if is_and:
            return f"{left} AND {right}", max(left_score, right_score)
        return ("({} OR {})" if parent_is_and else "{} OR {}").format(left, right), min(
            left_score, right_score
        )

    for expression, restriction in (generate_expression(4) for _ in range(200)):
        assert evaluate(expression).restriction == restriction


def test_detects_and_scores_notices(spark):
    cases = {
        "MIT License": (2, [0], [["mit"]], 0.1),
        "the GNU\n * General  Public-License, cc by cc by": (
            9,
            [1, 5, 7],
            [["gpl"], ["cc-by"], ["cc-by"]],
            0.7,
        ),
        "submit license, émit license, mit licenses": (6, [], [], 0.0),
        "😀 CC BY-NC 4.0": (6, [1, 1], [["cc-by"], ["cc-by-nc"]], 0.9),
        "/* SPDX-License-Identifier: (CC-BY-4.0 OR MIT) */": (
            9,
            [0, 3],
            [["cc-by", "mit"], ["cc-by"]],
            0.1,
        ),
        "SPDX-License-Identifier: ISC\nAll rights reserved": (
            7,
            [0, 4],
            [["isc"], ["proprietary"]],
            1.0,
        ),
        "add an SPDX license identifier": (5, [], [], 0.0),
        "word " * 300_000 + "Apache License": (300_002, [300_000], [["apache"]], 0.2),
        "apache": (1, [], [], 0.0),
        "license": (1, [], [], 0.0),
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases)), partitions=1))
    expected = [(doc_id, *result) for doc_id, result in enumerate(cases.values())]
    assert_rows(
        scanned_df.select(
            "doc_id", "n_words", "notices.word", "notices.labels", "score"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_edge_case_rows_have_no_notices(spark, rows):
    assert_rows(
        scan_licenses(documents(spark, rows)).drop("n_words"),
        [(doc_id, [], 0.0) for doc_id, _ in rows],
    )


def test_query_matches_reference_sql(spark, given_dir):
    assert_matches_sql(
        license_scan(spark, given_dir), given_dir, LICENSE_NAME_POSITIONS_SQL
    )
