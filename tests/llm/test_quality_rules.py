"""Test text metrics against plain Python and robust covariance against an exact single-machine estimate."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveywaves.llm.quality_rules import apply_quality_rules
from surveywaves.llm.queries import quality_rules, read_table
from surveywaves.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from surveywaves.llm.statements import TEXT_COUNTS_SQL
from surveywaves.session import create_local_dataframe
from tests.llm.corpus import (
    assert_matches_sql,
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    split,
)


def counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = list(zip(*(words[start:] for start in range(5))))
    window_counts = Counter(windows)
    n_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_counts_and_base_rules_match_reference_for_small_peer_groups(spark):
    filler = [f"w{i}" for i in range(40)]
    texts = [
        "a\n \n \na\na\r\n<#>\n\na",
        "a a a a a",
        "a a a a a a",
        " ".join(filler[:9]),
        " ".join(filler[:10]),
    ]
    texts += [
        " ".join(["a b c d e", *filler[:length], "a b c d e"]) for length in (39, 40)
    ]
    rows = list(enumerate(texts)) + make_edge_case_documents()
    expected = [
        (doc_id, *metrics, not metrics[-1], None)
        for doc_id, metrics in ((row[0], counts(row[1])) for row in rows)
    ]
    assert_rows(apply_quality_rules(documents(spark, rows)), expected)


def test_covariance_fit_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    outliers = rng.normal([25, -25], 2, (1000, 2))
    samples_by_group = {
        group: centre
        + np.vstack(
            [rng.multivariate_normal([0, 0], covariance, 3000), outliers[:n_outliers]]
        )
        for group, (centre, n_outliers) in enumerate([([0, 0], 1000), ([500, -70], 0)])
    }
    points = [
        (group, point)
        for group, samples in samples_by_group.items()
        for point in samples.tolist()
    ] + [(2, [3.0, 4.0])] * 99
    fits_df = fit_robust_covariance(
        create_local_dataframe(
            spark, points, "group long, point array<double>"
        ).repartition(3),
        2,
    )
    *gaussian_fits, constant_fit = fits_df.orderBy("group").collect()
    for fit, samples in zip(gaussian_fits, samples_by_group.values()):
        support = samples[:3000]
        for _ in range(30):
            offsets = samples - support.mean(axis=0)
            distances = np.einsum(
                "ij,jk,ik->i", offsets, np.linalg.inv(np.cov(support.T)), offsets
            )
            support = samples[np.argsort(distances)[: int(0.6 * len(samples))]]
        assert fit.n_points == len(samples) and fit.centre == pytest.approx(
            support.mean(axis=0), abs=0.7
        )
        estimated_cov = np.linalg.inv(np.reshape(fit.precision, (2, 2)))
        assert estimated_cov[0, 1] / np.sqrt(
            estimated_cov[0, 0] * estimated_cov[1, 1]
        ) == pytest.approx(0.8, abs=0.08)
    np.testing.assert_allclose(estimated_cov, covariance, rtol=0.25)
    assert constant_fit.centre + constant_fit.precision == pytest.approx(
        [3, 4, 1, 0, 0, 1], abs=1e-9
    )
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.01)


def test_detects_outliers_per_source_with_language_fallback(spark):
    rng = random.Random(2)
    uppercase_ids = {*range(100, 170), 99, 201}
    rows = [
        (
            doc_id,
            (
                generate_text(rng, 80).upper()
                if doc_id in uppercase_ids
                else generate_text(rng, 80)
            ),
        )
        for doc_id in [*range(171), 200, 201]
    ]
    rows += [(doc_id, generate_text(rng, 80)) for doc_id in range(300, 360)]
    docs = documents(spark, rows).withColumn(
        "source", F.expr("nullif(string(doc_id div 100), '0')")
    )
    assert_rows(
        apply_quality_rules(docs).filter("NOT kept").select("doc_id"),
        [(99,), (170,), (201,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, given_dir):
    result = quality_rules(spark, given_dir)
    assert_matches_sql(result, given_dir, TEXT_COUNTS_SQL)
    labelled_df = result.filter("NOT base_failed").join(
        read_table(spark, given_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.1
