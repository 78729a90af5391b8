"""Tests for column expressions against known examples and Python's standard library."""

from __future__ import annotations

import re
import sys
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, count_non_null
from surveywaves.functions.csv_text import csv_fields, split_csv_records, is_cut_off
from surveywaves.functions.headers import (
    header_code,
    header_fits,
    header_text,
    parent_code,
)
from surveywaves.functions.numbers import (
    as_flag,
    as_number,
    band_value,
    exact_percent,
    rate_percent,
)
from surveywaves.functions.text import with_text_key
from surveywaves.functions.times import utc_date
from surveywaves.labour.questions import SALARY_BANDS
from tests.made_up import csv_text


def make_text_df(spark, values):
    return spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))


def evaluate(spark, expression, values) -> dict:
    return dict(
        make_text_df(spark, list(values))
        .select("text", expression(F.col("text")))
        .collect()
    )


def keys(spark, values) -> list[str]:
    return (
        with_text_key(make_text_df(spark, list(values)), "text", "key")
        .toArrow()["key"]
        .to_pylist()
    )


def python_key(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.lower())
    return " ".join(re.findall("[a-z0-9]+", re.sub(r"[^\x00-\x7f]", "", decomposed)))


def test_text_key_examples(spark):
    expected = {
        "Região_onde  mora?": "regiao onde mora",
        "C/C++/C#": "c c c",
        "???": "",
        "LLM's": "llm s",
        "LLM’s": "llms",
        "a-b": "a b",
        "a–b": "ab",
        "Nº 1": "no 1",
        "ﬁm ½": "fim 12",
        "Straße": "strae",
        "X™y": "x y",
        "a 其他 b": "a b",
        "": "",
        None: None,
    }
    assert keys(spark, expected) == list(expected.values())


def test_text_key_matches_python_for_every_assigned_unicode_character(spark):
    all_characters = map(chr, range(sys.maxunicode))
    characters = [
        character
        for character in all_characters
        if unicodedata.category(character) not in ("Cs", "Cn", "Co")
    ]
    samples = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    assert keys(spark, samples) == list(map(python_key, samples))


@given(st.lists(st.text(), min_size=30, max_size=30))
def test_text_key_is_idempotent(spark, samples):
    text_keys = keys(spark, samples)
    assert text_keys == list(map(python_key, samples)) == keys(spark, text_keys)


def _make_header_parser(style: str):
    return lambda header: F.struct(
        *[
            extract(header, F.lit(style))
            for extract in (header_code, header_text, header_fits)
        ]
    )


def test_tuple_headers(spark):
    malformed_headers = ["('P9', \"text\")", "('a', 'b')\n", " ('a', 'b')", "1_a", ""]
    expected = {
        "('P9 ', ' it's ok ')": ("P9", "it's ok", True),
        "('P9','two\nlines')": ("P9", "two\nlines", True),
        "('\tP9',\xa0' costs $1\\\xa0')": ("P9", "costs $1\\", True),
        "('', ' ')": ("", "", True),
        "('a', 'b', 'c')": ("a", "b', 'c", True),
        **{header: (header, header, False) for header in malformed_headers},
    }
    assert evaluate(spark, _make_header_parser("tuple"), expected) == expected


def test_prefixed_headers(spark):
    expected = {
        "2.a_b_c": ("2.a", "b_c", True),
        " 2.a _ b ": (" 2.a ", " b ", True),
        "2.a_": ("2.a", "", True),
        "_😀": ("", "😀", True),
        "plain": ("plain", "plain", False),
    }
    assert evaluate(spark, _make_header_parser("prefixed"), expected) == expected


def test_parent_code(spark):
    expected = {"P2_b_1": "P2_b", "2.b.10": "2.b", "2.": "2", ".a": "", "id": None}
    assert evaluate(spark, parent_code, expected) == expected


def test_numbers_and_flags(spark):
    invalid = dict.fromkeys(
        [
            "True",
            "1,0",
            "NaN",
            "Infinity",
            "1d",
            "0x1",
            "١",
            "1\xa0",
            ".",
            "1e",
            "",
            None,
        ]
    )
    numbers = {
        " 1": 1.0,
        "0.0": 0.0,
        "-0": 0.0,
        "4e1": 40.0,
        ".5": 0.5,
        "1.\n": 1.0,
        "+10E-1": 1.0,
    }
    assert evaluate(spark, as_number, [*numbers, *invalid]) == {**numbers, **invalid}
    flags = {
        answer: {0: False, 1: True}.get(number) for answer, number in numbers.items()
    }
    assert evaluate(spark, as_flag, [*numbers, *invalid]) == {**flags, **invalid}


def test_band_value_requires_exact_label_match(spark):
    label = SALARY_BANDS[0].label
    unmatched_labels = [
        label + " ",
        label.upper(),
        unicodedata.normalize("NFD", label),
        None,
    ]
    expected = {label: 500, **dict.fromkeys(unmatched_labels)}
    assert (
        evaluate(spark, lambda answer: band_value(answer, SALARY_BANDS), expected)
        == expected
    )


def test_exact_and_rate_percent_differ_only_in_rounding(spark):
    numerator = F.lit(23)
    denominator = F.lit(80)
    zero = F.lit(0)
    percentages = [
        percent(numerator, total)
        for total in (denominator, zero)
        for percent in (exact_percent, rate_percent)
    ]
    assert spark.range(1).select(*percentages).first() == (28.8, 28.7, None, None)


def test_exact_percent_rounds_half_up(spark):
    fractions_df = spark.range(1, 201).select(
        F.explode(F.sequence(F.lit(0), "id")).alias("part"), "id"
    )
    for numerator, denominator, percent in fractions_df.select(
        "*", exact_percent(F.col("part"), F.col("id"))
    ).collect():
        assert percent == float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        "2024-01-01T00:30:00Z": "2024-01-01",
        "1969-12-31T23:59:59.999999Z": "1969-12-31",
        None: None,
    }
    assert (
        evaluate(
            spark,
            lambda text: utc_date(text.cast("timestamp")).cast("string"),
            expected,
        )
        == expected
    )


def test_column_names_with_special_characters(spark):
    names = ["cargo atual", "2.a", "back`tick"]
    df = (
        spark.range(1)
        .select(F.lit("x"), F.lit(None).cast("string"), F.lit("z"))
        .toDF(*names)
    )
    assert df.select(
        *map(column, names), count_non_null(names), count_non_null([])
    ).first() == ("x", None, "z", 2, 0)


def _parse_csv(text):
    return F.transform(split_csv_records(text), csv_fields)


@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é😀', max_size=5), min_size=1, max_size=5),
        min_size=10,
        max_size=30,
    )
)
def test_csv_round_trips_with_any_line_ending_and_quoting(spark, records):
    plain_csv = csv_text(records)
    variants = [
        plain_csv,
        plain_csv[:-1],
        "\N{BYTE ORDER MARK}" + csv_text(records, "\r\n\n", quote_all=True),
    ]
    assert list(evaluate(spark, _parse_csv, variants).values()) == [records] * 3


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    records = [['say "no", ' * 200_000, *["a,b"] * 50_000]]
    text = csv_text(records)
    assert evaluate(spark, _parse_csv, [text])[text] == records
    assert list(evaluate(spark, is_cut_off, [text, text[:-2]]).values()) == [
        False,
        True,
    ]
