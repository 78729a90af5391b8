"""Test credential spans against a Python regex reference. All keys, passwords and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from surveywaves.llm.credentials import redact_credentials, scan_credentials
from surveywaves.llm.queries import read_table, secret_scan
from tests.llm.corpus import assert_rows, documents, make_edge_case_documents

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "Made/Up+Key0" * 3
HEX = "0f" * 16
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_high_confidence_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_spans_are_leftmost_matches_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "Secret",
        "to\N{KELVIN SIGN}en",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["1234567", "AKIA", ACCESS, HEX[1:], "a"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(300)]
    rows += [
        rows[0],
        (300, 'token=secret = "long-enough"'),
        (301, "é " * 300_000 + HEX),
        *make_edge_case_documents(),
    ]
    high_confidence_spans = F.expr(
        "transform(filter(spans, span -> span.strong), span -> (span.kind, span.start, span.end))"
    )
    scanned_df = scan_credentials(documents(spark, rows)).select(
        "doc_id", high_confidence_spans
    )
    assert_rows(
        scanned_df,
        [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows],
    )


def test_low_confidence_spans_require_nearby_complementary_span(spark):
    cases = {
        f"{ACCESS} {OPAQUE}": ["access", "opaque"],
        OPAQUE: [],
        f"{ACCESS} {OPAQUE.lower()}": ["access"],
        "user = ann\npassword = tiny1": ["account", "password"],
        "user = ann\n\npassword = tiny1": [],
        "[a]\nuser = ann\n[b]\npassword = tiny1": [],
        "user = ann\nhost = db.example.test:5432": [],
        f"pin: 1234 and {OPAQUE}": [],
        "see postgres://db.example.test/x pwd=tiny": ["url", "password"],
        "login: ann, password: long-enough": ["account", "assign"],
        "user=ann".ljust(100) + "pwd=tiny": ["account", "password"],
        "user=ann".ljust(101) + "pwd=tiny": [],
        "user=ann " * 2000 + "pwd=tiny": ["account"] * 11 + ["password"],
    }
    scanned_df = scan_credentials(documents(spark, list(enumerate(cases))), reach=100)
    assert_rows(scanned_df.select("doc_id", "spans.kind"), enumerate(cases.values()))
    assert scanned_df.filter("doc_id = 0").select("spans.linked_to").first()[0] == [
        ["secret"],
        ["identifier"],
    ]


def test_redaction_masks_each_value_once_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "{HEX}" then {HEX}': '😀 token = "[REDACTED]" then [REDACTED]',
        f"secret={HEX}-{HEX}-x, done": "secret=[REDACTED], done",
        f"{ACCESS}\n{OPAQUE}.": "[REDACTED]\n[REDACTED].",
        "user = ann": "user = ann",
    }
    rows = list(enumerate(cases)) * 2 + make_edge_case_documents()
    docs_df = documents(spark, rows)
    redacted_df = redact_credentials(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, cases.get(text, text), "mine") for doc_id, text in rows]
    assert_rows(redacted_df.select("doc_id", "text", "tail"), expected)


def test_handles_empty_input(spark):
    assert (
        scan_credentials(documents(spark, [])).isEmpty()
        and redact_credentials(documents(spark, [])).isEmpty()
    )


def test_query_counts_and_hashes_high_confidence_spans(spark, given_dir):
    def summarise_spans(text: str | None) -> tuple:
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(serialized_spans.count(kind) for kind in HIGH_CONFIDENCE_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *summarise_spans(row.text))
        for row in read_table(spark, given_dir, "documents").collect()
    ]
    assert_rows(secret_scan(spark, given_dir).drop("spans"), expected)
