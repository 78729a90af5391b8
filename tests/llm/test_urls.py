"""Test URL rules on handwritten cases and the tree ensemble on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import random
from string import ascii_lowercase, digits

import pytest
from pyspark.sql import functions as F

from surveywaves.llm.queries import URL_RULES, read_table, url_filter
from surveywaves.llm.urls import (
    ALLOW,
    BLOCK,
    UNWANTED_HOST_WORDS,
    UrlRule,
    classify_urls,
    assign_seed_labels,
    train_url_model,
)
from surveywaves.session import create_local_dataframe
from tests.llm.corpus import assert_rows, words

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 200_000
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?next=/es/", "example.org", "", None, ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("://com/de/\nx://b.org/", "com", "/de/\nx://b.org/", "com/de/", BLOCK),
        ("ftp://É.telecom/de/", "É.telecom", "/de/", None, ALLOW),
        (f"http://a.org{long_path}", "a.org", long_path, "org/", ALLOW),
        ("example.com/de/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_local_dataframe(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES
    )
    pages_df = pages_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("host", "rule", "features", "probability", "suffix")
        }
    )
    labelled = [("http://a-b-c.biz/", True), *[(case[0], False) for case in cases]]
    model = train_url_model(
        create_local_dataframe(spark, labelled, LABELLED), n_trees=2
    )
    classified_df = classify_urls(pages_df, URL_RULES, model).drop("block_probability")
    assert_rows(
        classified_df, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )


def test_model_separates_held_out_spam_from_benign_urls(spark):
    rng = random.Random(1)

    def make_spam_url() -> str:
        host = "".join(rng.choices(ascii_lowercase + digits, k=rng.randint(8, 20)))
        query = "&".join(
            f"p{i}={rng.randrange(10**6)}" for i in range(rng.randrange(5))
        )
        return f"http://{host}.{rng.choice(['top', 'xyz', 'com'])}/{rng.randrange(999)}?{query}"

    def make_benign_url() -> str:
        host, *path = words(rng, rng.randint(1, 5))
        return f"http://{host}.{rng.choice(['org', 'net', 'com'])}/{'/'.join(path)}{rng.choice(['', '?page=2'])}"

    labelled = [
        (make_url(), make_url is make_spam_url)
        for make_url in [make_spam_url, make_benign_url, make_benign_url] * 300
    ]
    model = train_url_model(
        create_local_dataframe(spark, labelled[:600], LABELLED),
        n_trees=5,
        max_training_urls=400,
    )
    held_out_df = create_local_dataframe(
        spark, [(int(blocked), url) for url, blocked in labelled[600:]], PAGES
    )
    is_correct = (F.col("verdict") == BLOCK) == (F.col("page_id") == 1)
    assert (
        classify_urls(held_out_df, [], model).filter(is_correct).count() >= 0.97 * 300
    )


@pytest.mark.parametrize(
    ("labelled", "verdict"), [([], ALLOW), ([("a", True), ("b", None)], BLOCK)]
)
def test_insufficient_labels_yield_constant_model_and_tied_rules_block(
    spark, labelled, verdict
):
    model = train_url_model(create_local_dataframe(spark, labelled, LABELLED))
    tied_rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/xy")]
    classified_df = classify_urls(
        create_local_dataframe(spark, [(1, "s://c/"), (2, "s://a.b/xy")], PAGES),
        tied_rules,
        model,
    )
    assert_rows(classified_df.select("page_id", "verdict"), [(1, verdict), (2, BLOCK)])
    assert classify_urls(
        create_local_dataframe(spark, [], PAGES), tied_rules, model
    ).isEmpty()


def test_assigns_seed_labels_only_to_unambiguous_urls(spark):
    urls = [
        "http://free-bets.org/",
        "http://alphabets.org/",
        "http://shop.com/de/",
        "http://shop.net/casino",
        None,
    ]
    assert_rows(
        assign_seed_labels(
            create_local_dataframe(spark, enumerate(urls), PAGES), URL_RULES
        ),
        [(urls[0], True), (urls[1], False)],
    )


def test_query_blocks_unwanted_hosts_without_matching_rule(spark, given_dir):
    classified_rows = url_filter(spark, given_dir).collect()
    assert len(classified_rows) == read_table(spark, given_dir, "pages").count()
    outcomes = {
        (any(word in row.host for word in UNWANTED_HOST_WORDS), row.verdict)
        for row in classified_rows
        if not row.rule
    }
    assert outcomes == {(True, BLOCK), (False, ALLOW)}
