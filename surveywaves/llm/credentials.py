"""Detect and redact credentials using only DataFrame functions.

A credential often has several parts: an identifier, a secret and an endpoint. Strong candidates are always reported.
A weak candidate, such as a username, short password or URL, is reported only if a complementary part is nearby in
the same scope: a secret pairs with an identifier or an endpoint. A blank line or a `[section]` line starts a new scope.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveywaves.llm.frames import (
    DOC_JOIN_KEYS,
    nest_with_doc_keys,
    select_keyed_docs,
    stored,
)
from surveywaves.operators.joins import join_lookup

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
PROXIMITY_CHARS = 300
MASK = "[REDACTED]"


class CredentialRule(NamedTuple):
    """A detection rule. Group 2 of `pattern` captures the value, which ends the match and must satisfy `accepts`."""

    name: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def _has_mixed_case_and_digit(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHARACTER = "[A-Za-z0-9+/_.=-]"
_PASSWORD_NAMES = rf"pass(?:word|wd)(?!{_ASSIGNMENT_PATTERN}{_KEY_CHARACTER}{{8}})|passphrase|pwd|(?<![a-z])(?:pass|pin)"
_ACCOUNT_NAMES = "user(?:_?name)?|login|client_?id|app_?id|account_?(?:name|sid)"
_SCHEMES = r"https?|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3"

CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        True,
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_KEY_CHARACTER}+)",
        lambda value: F.length(value) >= 8,
    ),
    CredentialRule("access", IDENTIFIER, True, "()(AKIA[A-Z0-9]{12,})"),
    CredentialRule("hex", SECRET, True, "()([0-9a-f]{32,})"),
    CredentialRule(
        "password",
        SECRET,
        False,
        rf"""(?i)({_PASSWORD_NAMES}){_ASSIGNMENT_PATTERN}([^\s"',;\[]{{4,}})""",
    ),
    CredentialRule(
        "opaque",
        SECRET,
        False,
        "(?<![A-Za-z0-9+/.])()([A-Za-z0-9+/]{30,}={0,2})",
        _has_mixed_case_and_digit,
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)({_ACCOUNT_NAMES}){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.-]+(?::\d+)?)",
    ),
    CredentialRule("url", ENDPOINT, False, rf"""({_SCHEMES})://([^\s"'<>]+)"""),
)


def _matches_rule(text: Column, kind: CredentialRule) -> Column:
    """Test for a match. Rules that require a colon or equals sign are prefiltered, so most texts skip the regex."""
    needs_separator = _ASSIGNMENT_PATTERN in kind.pattern or "://" in kind.pattern
    prefilter = (
        text.contains(":") | text.contains("=") if needs_separator else F.lit(True)
    )
    return prefilter & text.rlike(kind.pattern)


def _dispatch_by_rule(
    build_expr: Callable[[CredentialRule], Column | str | bool],
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("rank") == rank, build_expr(kind))
            for rank, kind in enumerate(CREDENTIAL_RULES)
        )
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Find each rule's leftmost non-overlapping matches, with offsets from a running sum of match and gap lengths."""
    text = F.col("text")

    def extract_matches(kind: CredentialRule) -> Column:
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
        gaps = F.split(text, kind.pattern)
        return F.when(
            _matches_rule(text, kind),
            F.arrays_zip(matches.alias("match"), gaps.alias("gap")),
        )

    by_rule = select_keyed_docs(docs).select(
        *DOC_JOIN_KEYS,
        F.posexplode(F.array(*map(extract_matches, CREDENTIAL_RULES))).alias(
            "rank", "pieces"
        ),
    )
    with_lengths = (
        by_rule.select(
            *DOC_JOIN_KEYS, "rank", F.posexplode("pieces").alias("place", "piece")
        )
        .filter(F.col("piece.match").isNotNull())
        .withColumn(
            "value",
            _dispatch_by_rule(
                lambda kind: F.regexp_extract("piece.match", kind.pattern, 2)
            ),
        )
        .select(
            *DOC_JOIN_KEYS,
            "rank",
            "place",
            F.length("piece.gap").alias("gap_chars"),
            F.length("piece.match").alias("match_chars"),
            F.length("value").alias("value_chars"),
            F.regexp_count("piece.gap", F.lit(r"\n(?=[ \t\r]*\n|\[)")).alias(
                "scope_breaks"
            ),
            _dispatch_by_rule(lambda kind: kind.accepts(F.col("value"))).alias(
                "accepted"
            ),
        )
    )
    running_window = Window.partitionBy(*DOC_JOIN_KEYS, "rank").orderBy("place")
    end = F.sum(F.col("gap_chars") + F.col("match_chars")).over(running_window)
    with_offsets = with_lengths.distinct().withColumns(
        {"end": end, "scope": F.sum("scope_breaks").over(running_window)}
    )
    return with_offsets.filter("accepted").select(
        *DOC_JOIN_KEYS,
        "scope",
        (F.col("end") - F.col("match_chars")).alias("start"),
        "rank",
        "end",
        (F.col("end") - F.col("value_chars")).alias("value_start"),
        _dispatch_by_rule(lambda kind: kind.name).alias("kind"),
        _dispatch_by_rule(lambda kind: kind.role).alias("role"),
        _dispatch_by_rule(lambda kind: kind.strong).alias("strong"),
    )


def _confirm_candidates(docs: DataFrame, reach: int) -> DataFrame:
    """Interval-join candidates to their complementary parts, and drop unmatched weak candidates.

    Parts with the same role that start in the same bin of `reach` characters are merged into one interval, so a
    candidate joins at most three intervals per role, regardless of how many parts are nearby.
    """
    candidates = stored(_find_candidates(docs), "credential-parts").withColumn(
        "cell", F.floor(F.col("start") / reach)
    )
    join_keys = [*DOC_JOIN_KEYS, "scope", "cell"]
    intervals = (
        candidates.groupBy(*join_keys, F.col("role").alias("partner"))
        .agg(
            (F.min("start") - reach).alias("low"),
            (F.max("start") + reach).alias("high"),
        )
        .withColumn("cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)))
        .withColumnsRenamed({name: f"partner_{name}" for name in join_keys})
    )
    join_conditions = [
        *(F.col(name) == F.col(f"partner_{name}") for name in join_keys),
        F.col("start").between(F.col("low"), F.col("high")),
        (F.col("role") == SECRET) != (F.col("partner") == SECRET),
    ]
    linked_roles = F.sort_array(F.collect_set("partner")).alias("linked_to")
    linked = (
        candidates.join(intervals, join_conditions, "left")
        .groupBy(candidates.columns)
        .agg(linked_roles)
    )
    return linked.filter(F.col("strong") | (F.size("linked_to") > 0))


def scan_credentials(docs: DataFrame, reach: int = PROXIMITY_CHARS) -> DataFrame:
    """Return each input row's `doc_id` and credential `spans`, sorted by start and then by `CREDENTIAL_RULES` order.

    A span has `start`, `end` and `value_start` (zero-based code point offsets, end exclusive), `kind`, `rank`, `role`,
    a `strong` flag, and `linked_to`, the roles of the complementary parts that start within `reach` characters.
    Spans from different rules may overlap. Null or empty texts have no spans, and long texts are scanned in full.
    Duplicate rows get identical results. Other columns are ignored, and empty input produces empty output.
    """
    span = F.struct(
        "start", "rank", "end", "value_start", "kind", "role", "strong", "linked_to"
    )
    findings = (
        _confirm_candidates(docs, reach)
        .groupBy(DOC_JOIN_KEYS)
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    docs_with_spans = join_lookup(
        select_keyed_docs(docs), findings, DOC_JOIN_KEYS, "left"
    )
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_credentials(
    docs: DataFrame, reach: int = PROXIMITY_CHARS, mask: str = MASK
) -> DataFrame:
    """Replace each value found by `scan_credentials` with `mask`, using a single mask for overlapping values.

    All rows and columns are preserved. Texts without findings are unchanged, and null texts stay null.
    """
    preceding_window = (
        Window.partitionBy(DOC_JOIN_KEYS)
        .orderBy("value_start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _confirm_candidates(docs, reach).withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    gap = F.when(
        F.col("value_start") >= F.col("resume"), F.struct("resume", "value_start")
    )
    redactions = spans.groupBy(DOC_JOIN_KEYS).agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )

    text = F.col("row.text")
    gap_texts = F.transform(
        "gaps",
        lambda gap: F.substr(
            text, gap["resume"] + 1, gap["value_start"] - gap["resume"]
        ),
    )
    masked = F.concat_ws(mask, gap_texts, F.substr(text, F.col("tail") + 1))
    redacted = F.col("row").withField(
        "text", F.when(F.col("tail").isNull(), text).otherwise(masked)
    )
    return (
        nest_with_doc_keys(docs)
        .join(stored(redactions, "redactions"), DOC_JOIN_KEYS, "left")
        .select(redacted.alias("row"))
        .select("row.*")
    )
