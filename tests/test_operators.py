"""Tests for generic operators on small DataFrames, and for approximate queries against exact results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveywaves.labour import marts
from surveywaves.labour import questions as q
from surveywaves.labour.reports import top_roles
from surveywaves.operators import similarity as similarity_search
from surveywaves.operators.adoption import compute_adoption, compute_multi_adoption
from surveywaves.operators.bands import (
    compute_band_stats,
    compute_median_interval,
    compute_rank_correlation,
)
from surveywaves.operators.components import connected_components
from surveywaves.operators.crosstabs import build_banner_tables, compute_quartiles
from surveywaves.operators.fieldwork import detect_bursts
from surveywaves.operators.ordering import (
    ascending,
    descending,
    order_by_labels,
    with_row_number,
    top_k,
    with_dense_rank,
)
from surveywaves.operators.similarity import find_near_duplicate_keys
from surveywaves.operators.waves import with_growth
from surveywaves.plans.analyses.queries import (
    approx_numeric_quantiles,
    median_salary_interval,
)
from surveywaves.plans.archive.queries import similar_questions
from surveywaves.plans.silver.queries import approx_distinct_answers
from surveywaves.plans.statements import statement
from surveywaves.session import create_local_dataframe, get_partition_count
from tests.compare import rows, fetch_sql_rows
from tests.made_up import make_small_survey


def test_band_stats_use_lower_median_and_separate_total_and_non_null_counts(spark):
    df = create_local_dataframe(
        spark,
        [*[("a", value) for value in (10, 20, 30, 40, None)], (None, None)],
        "g string, v int",
    )
    assert rows(compute_band_stats(df, ["g"], "v")) == [
        ("a", 5, 4, 20, 25.0),
        (None, 1, 0, None, None),
    ]


def test_rank_correlation_is_null_for_constant_column(spark):
    data = [("flat", 1, 5), ("flat", 2, 5), ("down", 1, 900), ("down", 2, 5)]
    df = create_local_dataframe(spark, data, "g string, x int, y int")
    assert rows(compute_rank_correlation(df, ["g"], "x", "y")) == [
        ("down", 2, -1.0),
        ("flat", 2, None),
    ]


def test_unparseable_flags_count_toward_adoption_denominator(spark):
    flags_df = create_local_dataframe(
        spark,
        [(answer, None) for answer in ("1", "0", "True", None)],
        "a string, b string",
    )
    assert rows(compute_adoption(flags_df, "a", [])) == [(1.0, 3, 33.3)]
    assert rows(compute_multi_adoption(flags_df, ["a", "b"], "flag")) == [
        ("a", 1.0, 3, 33.3),
        ("b", None, 0, None),
    ]
    assert (
        compute_multi_adoption(flags_df, [], "flag").dtypes
        == compute_multi_adoption(flags_df, ["a"], "flag").dtypes
    )


def test_publishes_roles_with_at_least_30_respondents_even_without_salaries(spark):
    band_label = q.SALARY_BANDS[0].label
    answers = (
        [("thirty", band_label)] * 30
        + [("twenty-nine", band_label)] * 29
        + [("unpaid", "none")] * 30
        + [("", band_label)] * 30
    )
    silver_df = make_small_survey(spark, [q.ROLE, q.SALARY_BAND], answers).silver()
    mart_df = marts.SALARY_BY_ROLE.build(marts.with_salary(silver_df))
    assert rows(mart_df) == [("thirty", 500, 30), ("unpaid", None, 30), (None, 500, 30)]
    assert top_roles(mart_df).collect() == [
        (1, "thirty", 500, 30),
        (2, "unpaid", None, 30),
    ]


def test_closed_questions_have_at_most_100_distinct_answers_across_waves(spark):
    answers = [(f"a{i % 100}", f"b{i}", "x") for i in range(101)]
    survey = make_small_survey(
        spark, ["closed", "open", "banner"], answers, waves=("one", "two")
    )
    totals_df = (
        build_banner_tables(survey, ["banner"])
        .groupBy("ano_pesquisa", "pergunta", "base")
        .sum("n")
    )
    assert rows(totals_df) == [("one", "closed", 51, 51), ("two", "closed", 50, 50)]


def test_growth_compares_only_consecutive_waves_in_declared_order(spark):
    medians_df = create_local_dataframe(
        spark,
        [("z", 10_000), ("a", 14_000), ("b", 18_000)],
        "ano_pesquisa string, v int",
    )
    growth_df = with_growth(
        medians_df.withColumn("g", F.lit(1)), "v", ["g"], ["z", "a", "m", "b"]
    )
    assert rows(growth_df.select("ano_pesquisa", "change_pct")) == [
        ("a", 40.0),
        ("b", None),
        ("z", None),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_row_number(spark.range(1000), [descending("id")])
    assert get_partition_count(result) > 1
    assert result.collect() == [(i + 1, 999 - i) for i in range(1000)]


def test_unlisted_labels_and_nulls_sort_last(spark):
    df = create_local_dataframe(
        spark,
        [(None, 1), ("x", 3), ("Pleno", None), ("Júnior", 3)],
        "level string, n int",
    )
    ordered_df = with_row_number(
        df, [order_by_labels("level", ["Pleno", "Júnior"]), ascending("level")]
    )
    assert [row.level for row in ordered_df.collect()] == ["Pleno", "Júnior", "x", None]
    assert top_k(df, [descending("n"), ascending("level")], 2).collect() == [
        (1, "Júnior", 3),
        (2, "x", 3),
    ]
    assert rows(with_dense_rank(df, "n", "rank").drop("level")) == [
        (1, 2),
        (3, 1),
        (3, 1),
        (None, None),
    ]


def test_detects_bursts_across_time_bucket_boundaries(spark):
    rng = random.Random(1)
    gaps = [60] * 25_000 + [
        rng.choice([0, 1, 59, 60, 60, 61, 200]) for _ in range(40_000)
    ]
    timestamps = list(accumulate(gaps, initial=-700_000))
    runs = [[0]]
    for i in range(1, len(timestamps)):
        if gaps[i - 1] > 60:
            runs.append([])
        runs[-1].append(i)

    responses_df = create_local_dataframe(
        spark, enumerate(timestamps), "response_id bigint, at bigint"
    ).withColumns(
        {
            "ano_pesquisa": F.lit("w"),
            "invite_id": F.lit(1),
            "submitted_at": F.timestamp_seconds("at"),
        }
    )
    bursts_df = detect_bursts(responses_df).select(
        F.unix_seconds("started_at"),
        F.unix_seconds("ended_at"),
        "response_count",
        "first_response_id",
    )
    assert rows(bursts_df) == [
        (timestamps[run[0]], timestamps[run[-1]], len(run), run[0])
        for run in runs
        if len(run) >= 3
    ]


@pytest.mark.parametrize("max_edges_per_task", [1_000, 5])
def test_connected_components_match_for_single_task_and_join_strategies(
    spark, max_edges_per_task
):
    rng = random.Random(2)
    chain = rng.sample([f"c{i}" for i in range(40)], 40)
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])] + [
        (1, "hub", f"s{i}") for i in range(20)
    ]
    edges += [
        (2, f"c{rng.randrange(60)}", f"c{rng.randrange(60)}") for _ in range(35)
    ] + [(3, "b", "a"), (3, "z", "z")]

    roots = {(graph, node): node for graph, a, b in edges if a != b for node in (a, b)}
    for graph, a, b in [edge for edge in edges if edge[1] != edge[2]] * len(edges):
        roots[graph, a] = roots[graph, b] = min(roots[graph, a], roots[graph, b])
    components_df = connected_components(
        create_local_dataframe(spark, edges, "graph bigint, a string, b string"),
        max_edges_per_task,
    )
    assert rows(components_df) == sorted((*node, root) for node, root in roots.items())


def _jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def _check_pairs_and_get_missed_keys(
    pairs: list[tuple], keys: set[str]
) -> tuple[set[str], set[str]]:
    """Validate the pairs, then return the missed keys and all keys that have a near duplicate."""
    tokens = {key: set(key.split()) for key in keys}
    expected_keys = {
        key
        for pair in combinations(keys, 2)
        if _jaccard_similarity(*map(tokens.get, pair)) >= 0.8
        for key in pair
    }
    assert len({key for key, _, _ in pairs}) == len(pairs)
    for key, other_key, similarity in pairs:
        assert (
            key != other_key
            and similarity == _jaccard_similarity(tokens[key], tokens[other_key]) >= 0.8
        )
    return expected_keys - {key for key, _, _ in pairs}, expected_keys


def test_finds_near_duplicate_keys_of_varying_length(spark):
    rng, keys = random.Random(3), set()
    for size in [*range(1, 20), 30, 60] * 20:
        tokens = [f"w{token_id}" for token_id in rng.sample(range(150), size + 12)]
        num_dropped = rng.randint(0, size // 5)
        variant = tokens[
            num_dropped : size
            + rng.randint(0, 1 + (size - num_dropped) // 4 - num_dropped)
        ]
        keys |= {" ".join(tokens[:size]), " ".join(rng.sample(variant, len(variant)))}
    keys_df = create_local_dataframe(
        spark, [(key,) for key in [*keys, *keys, ""]], "pergunta_normalizada string"
    )
    missed_keys, expected_keys = _check_pairs_and_get_missed_keys(
        rows(find_near_duplicate_keys(keys_df)), keys
    )
    assert len(expected_keys) > 400 and not missed_keys


@pytest.mark.parametrize(("stem_words", "own_words"), [(16, 2), (24, 3), (40, 5)])
def test_pairs_grid_questions_correctly_despite_long_shared_stem(
    spark, stem_words, own_words
):
    def make_key(index: int) -> str:
        unique_tokens = [f"own{index}x{i}" for i in range(own_words)]
        return " ".join(
            [
                *(f"stem{i}" for i in range(stem_words)),
                f"pair{index // 2}",
                *unique_tokens,
            ]
        )

    keys_df = create_local_dataframe(
        spark, [(make_key(i),) for i in range(1000)], "pergunta_normalizada string"
    )
    pairs = rows(find_near_duplicate_keys(keys_df).drop("similarity"))
    assert pairs == sorted((make_key(i), make_key(i ^ 1)) for i in range(1000))


def test_large_near_duplicate_cluster_is_matched_via_representatives(
    spark, monkeypatch
):
    probe_counts = []
    original_possible_pairs = similarity_search._possible_pairs
    monkeypatch.setattr(
        similarity_search,
        "_possible_pairs",
        lambda *args: probe_counts.append(args[0].count())
        or original_possible_pairs(*args),
    )
    keys_df = spark.range(20_000).selectExpr(
        "concat('a b c d e f g h i j k l ', id) AS pergunta_normalizada"
    )
    assert find_near_duplicate_keys(keys_df).count() == 20_000 and probe_counts == [0]


@pytest.mark.parametrize(
    ("vocabulary", "sizes"), [(18, range(9, 17)), (80, range(46, 54))]
)
def test_keys_without_rare_tokens_reach_full_recall_with_few_candidate_pairs(
    spark, monkeypatch, vocabulary, sizes
):
    rng = random.Random(5)
    candidate_counts = []
    original_verified = similarity_search._verified
    keys = {
        " ".join(
            f"w{token_id}"
            for token_id in rng.sample(range(vocabulary), rng.choice(sizes))
        )
        for _ in range(600)
    }
    keys |= {key.split(" ", 2)[2] for key in sorted(keys)[:40]}

    def count_and_verify(candidates_df, key_lookup):
        candidate_counts.append(
            candidates_df.select("id", "other_id").distinct().count()
        )
        return original_verified(candidates_df, key_lookup)

    monkeypatch.setattr(similarity_search, "_verified", count_and_verify)
    monkeypatch.setattr(similarity_search, "KEYS_PER_TILE", 100, raising=False)
    keys_df = create_local_dataframe(
        spark, [(key,) for key in keys], "pergunta_normalizada string"
    )
    missed_keys, expected_keys = _check_pairs_and_get_missed_keys(
        rows(find_near_duplicate_keys(keys_df)), keys
    )
    assert len(expected_keys) >= 80 and not missed_keys
    assert candidate_counts[-1] < 5 * len(keys)


def test_finds_all_similar_questions_in_archive(spark, any_dir):
    sql = statement(
        "archive_columns",
        body="SELECT pergunta_normalizada FROM archive_columns WHERE status <> 'blank'",
    )
    missed_keys, _ = _check_pairs_and_get_missed_keys(
        rows(similar_questions(spark, any_dir)),
        {key for key, in fetch_sql_rows(any_dir, sql)},
    )
    assert not missed_keys


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir):
    body = """SELECT ano_pesquisa, column_no, count(resposta), count(DISTINCT resposta)
              FROM declared_columns LEFT JOIN raw_cells USING (ano_pesquisa, column_no) GROUP BY ALL"""
    exact = sorted(
        fetch_sql_rows(any_dir, statement("declared_columns", "raw_cells", body=body))
    )
    estimated = rows(approx_distinct_answers(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count) and (
            estimate == 0
        ) == (exact_count == 0)


def test_approx_quartiles_are_within_one_rank_of_exact(spark, any_dir):
    body = """SELECT ano_pesquisa, nivel, pergunta, list(number ORDER BY number) FROM (
                  SELECT r.ano_pesquisa, nivel, pergunta, number
                  FROM silver_rows r JOIN silver_answers USING (response_id, age)
                  WHERE pergunta IN ('idade', 'horas por semana', 'duracao em segundos')
                  UNION ALL SELECT ano_pesquisa, nivel, 'salario_estimado', salario FROM silver_rows
              ) WHERE number IS NOT NULL GROUP BY ALL"""
    groups = {
        tuple(key): values
        for *key, values in fetch_sql_rows(any_dir, statement("silver_rows", body=body))
    }
    result = rows(approx_numeric_quantiles(spark, any_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for *key, n, p25, p50, p75 in result:
        for probability, quantile in ((0.25, p25), (0.5, p50), (0.75, p75)):
            min_rank = bisect_left(groups[tuple(key)], quantile) + 1
            max_rank = bisect_right(groups[tuple(key)], quantile)
            assert (
                min_rank <= max_rank
                and min_rank - 1 <= math.ceil(probability * n) <= max_rank + 1
            )


def test_quartiles_stay_accurate_when_many_sketches_are_merged(spark):
    size = 2_000_003
    permuted_df = spark.range(size, numPartitions=64).select(
        (F.col("id") * 611_953 % size + 1).alias("position")
    )
    result = compute_quartiles(permuted_df, [], {"position": F.col("position")}).first()
    assert [result.p25, result.p50, result.p75] == pytest.approx(
        [size / 4, size / 2, size * 3 / 4], abs=size / 10_000
    )


@pytest.mark.parametrize("size", [30, 31, 400])
def test_median_interval_matches_bootstrap_resampling(spark, size):
    resamples = np.sort(np.random.default_rng(4).integers(1, size + 1, (20_000, size)))
    expected = np.quantile(
        resamples[:, (size - 1) // 2], [0.025, 0.975], method="inverted_cdf"
    )
    result = compute_median_interval(
        spark.range(1, size + 1).withColumn("g", F.lit(1)), ["g"], "id"
    ).first()
    assert (result.n, result.mediana) == (size, (size + 1) // 2)
    assert [result.ci_low, result.ci_high] == pytest.approx(expected, abs=1)


def test_salary_interval_bounds_are_about_sqrt_n_ranks_from_median(spark, any_dir):
    body = """SELECT ano_pesquisa, nivel, list(salario ORDER BY salario) FROM silver_rows
              WHERE age = 1 AND nivel IS NOT NULL AND salario IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    groups = sorted(fetch_sql_rows(any_dir, statement("silver_rows", body=body)))
    for (*key, values), result in zip(
        groups, rows(median_salary_interval(spark, any_dir)), strict=True
    ):
        n, sqrt_n = len(values), math.sqrt(len(values))
        assert result[:4] == (*key, n, values[(n - 1) // 2])
        assert (
            values[int(n / 2 - sqrt_n) - 1]
            <= result[4]
            <= values[int(n / 2 - 0.9 * sqrt_n) + 1]
        )
        assert (
            values[int(n / 2 + 0.9 * sqrt_n) - 1]
            <= result[5]
            <= values[int(n / 2 + sqrt_n) + 1]
        )
