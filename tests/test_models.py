"""Tests for the models: agreement with brute-force references, holdout accuracy, and sparse or empty inputs."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from surveywaves.functions.numbers import as_flag
from surveywaves.labour import questions as q
from surveywaves.models import option_sets
from surveywaves.models.alias_matching import score_reviews
from surveywaves.models.answer_models import predict_band, predict_flag
from surveywaves.models.autocoding import autocode
from surveywaves.models.band_curve import fit_log_normal
from surveywaves.models.label_effects import fit_ridge_effects
from surveywaves.models.segments import segment_respondents
from surveywaves.models.themes import compute_theme_shares
from surveywaves.plans.models import queries
from surveywaves.plans.statements import statement
from surveywaves.session import create_local_dataframe
from surveywaves.sources.tables import read_archive, read_table, read_targets
from surveywaves.spec import Band
from tests.compare import rows, run_sql, fetch_sql_rows
from tests.made_up import make_small_survey

QUESTION_NAMES = {
    "regiao": q.REGION,
    "ensino": q.EDUCATION,
    "cargo": q.ROLE,
    "faixa_salarial": q.SALARY_BAND,
}


def read_current_responses(data_dir: str) -> pd.DataFrame:
    sql = statement(
        "silver_rows", body="FROM silver_rows WHERE age = 1 ORDER BY response_id"
    )
    return (
        run_sql(data_dir, sql)
        .to_pandas()
        .rename(columns=QUESTION_NAMES)
        .set_index("response_id")
    )


def to_pandas_by_response_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("response_id").sort_index()


def ticks(data_dir: str) -> dict[int, list[str]]:
    body = """SELECT response_id, list(pergunta ORDER BY pergunta) FROM flag_answers
              WHERE age = 1 AND number = 1 GROUP BY ALL"""
    return dict(sorted(fetch_sql_rows(data_dir, statement("flag_answers", body=body))))


def compute_roc_auc(predictions: pd.DataFrame, label_col: str) -> float:
    holdout = predictions[predictions.held_out & predictions[label_col].notna()]
    is_positive = holdout[label_col].astype(bool)
    return (
        holdout.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_raking_weights_match_row_level_reference(spark, any_dir):
    responses = read_current_responses(any_dir)
    targets = read_targets(spark, any_dir)
    expected = pd.Series(np.nan, responses.index)
    has_target = [
        responses[question].isin(shares) for question, shares in targets.items()
    ]
    for _, wave in responses[
        np.all([responses.ano_pesquisa.notna(), *has_target], axis=0)
    ].groupby("ano_pesquisa"):
        weights = pd.Series(1.0, wave.index)
        for question in sorted(targets) * 30:
            shares, labels = targets[question], wave[question]
            target_totals = (
                len(wave)
                * labels.map(shares)
                / sum(shares[label] for label in set(labels))
            )
            weights *= target_totals / weights.groupby(labels).transform("sum")
        expected[wave.index] = weights
    result = to_pandas_by_response_id(queries.raking_weights(spark, any_dir))
    assert result.ano_pesquisa.to_dict() == responses.ano_pesquisa.to_dict()
    np.testing.assert_allclose(result.weight, expected, rtol=1e-7)


def test_weighted_salary_statistics_use_raking_weights(spark, any_dir):
    weights = to_pandas_by_response_id(queries.raking_weights(spark, any_dir)).weight
    salaries = (
        read_current_responses(any_dir)
        .join(weights)
        .dropna(subset=["salario", "weight"])
        .sort_values("salario")
    )
    result = rows(queries.weighted_salary_by_level(spark, any_dir))
    for (key, group), row in zip(
        salaries.groupby(["ano_pesquisa", "nivel"]), result, strict=True
    ):
        total = group.weight.sum()
        median = group.salario[group.weight.cumsum() >= total / 2].min()
        expected = (
            len(group),
            total**2 / (group.weight**2).sum(),
            median,
            group.salario @ group.weight / total,
        )
        assert row[:2] == key and row[2:] == pytest.approx(expected)


def _log_likelihood(band_counts: Counter, median: float, sigma: float) -> float:
    """Return the log-likelihood up to a constant, using per-band quadrature to stay accurate in the far tails."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def log_probability(band: Band) -> float:
        low, high = (
            math.log(bound / median) / sigma
            for bound in (band.floor or band.top, band.top or band.floor)
        )
        low, high = low if band.floor else min(high, 0) - 12, (
            high if band.top else max(low, 0) + 12
        )
        z_scores = low + (high - low) * (nodes + 1) / 2
        return np.logaddexp.reduce(np.log(weights * (high - low)) - z_scores**2 / 2)

    return sum(
        band_counts[band.label] * log_probability(band)
        for band in q.SALARY_BANDS
        if band_counts[band.label]
    )


def _assert_maximizes_likelihood(counts: Counter, median: float, sigma: float) -> None:
    perturbed = [
        _log_likelihood(counts, median * a, sigma * b)
        for a, b in product([1 - 1e-5, 1, 1 + 1e-5], repeat=2)
    ]
    assert _log_likelihood(counts, median, sigma) == max(perturbed)


def test_salary_curve_fit_is_a_local_likelihood_maximum(spark, any_dir):
    salaries = read_current_responses(any_dir).dropna(subset="salario")
    groups = {
        key: Counter(group[q.SALARY_BAND])
        for key, group in salaries.groupby(["ano_pesquisa", "nivel"])
    }
    fitted = rows(queries.salary_curve_fit(spark, any_dir))
    eligible = {
        key: counts.total()
        for key, counts in groups.items()
        if counts.total() >= 30 and len(counts) >= 3
    }
    assert {row[:2]: row[2] for row in fitted} == eligible
    for wave, level, _, median, sigma in fitted:
        _assert_maximizes_likelihood(groups[wave, level], median, sigma)


def test_log_normal_fit_handles_imbalanced_band_counts(spark):
    cases = {
        "ends": {0: 20, 6: 1, 12: 20},
        "outlier": {0: 1, 9: 7471, 10: 420},
        "peak": {3: 1, 4: 3000, 5: 1},
        "top": {10: 1, 11: 1, 12: 99},
        "two": {1: 40, 2: 40},
    }
    counts = {
        name: Counter({q.SALARY_BANDS[i].label: n for i, n in hist.items()})
        for name, hist in cases.items()
    }
    answers = [
        (name, label)
        for name in counts
        for label in [*counts[name].elements(), "unknown", None]
    ]
    df = create_local_dataframe(spark, answers, "g string, band string")
    fitted = rows(fit_log_normal(df, ["g"], "band", q.SALARY_BANDS, 30))
    assert [row[:2] for row in fitted] == [
        ("ends", 41),
        ("outlier", 7892),
        ("peak", 3002),
        ("top", 101),
    ]
    for name, _, median, sigma in fitted:
        _assert_maximizes_likelihood(counts[name], median, sigma)


def _fit_dense_ridge(
    pdf: pd.DataFrame,
    factors: list[str],
    target: pd.Series,
    min_count: int,
    penalty: float,
) -> dict:
    terms = [
        (name, label, n)
        for name in factors
        for label, n in pdf[name].value_counts().items()
        if n >= min_count
    ]
    design = np.column_stack(
        [np.ones(len(pdf)), *[pdf[name] == label for name, label, _ in terms]]
    )
    ridge = penalty * len(pdf) * np.diag([0] + [1] * len(terms))
    effects = np.linalg.solve(
        design.T @ design + ridge, design.T @ (target - target.mean())
    )
    effects[0] += target.mean()
    return dict(zip([("intercept", "intercept", len(pdf)), *terms], effects))


def test_salary_effects_match_dense_ridge_regression(spark, any_dir):
    salaries = read_current_responses(any_dir).dropna(subset="salario")
    factors = ["ano_pesquisa", *queries.SALARY_FACTORS]
    expected = (
        _fit_dense_ridge(salaries, factors, np.log(salaries.salario), 30, 0.001)
        if len(salaries)
        else {}
    )
    result = {
        row[:3]: math.log(row[3])
        for row in rows(queries.salary_drivers(spark, any_dir))
    }
    assert result == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("min_count", [2, 1_000])
def test_ridge_excludes_rare_labels_and_supports_intercept_only_fit(spark, min_count):
    rng = random.Random(5)
    data = [
        (rng.choice(["x", "y", None]), rng.choice("xz"), rng.random())
        for _ in range(60)
    ] + [("rare", "x", 9.0)]
    pdf = pd.DataFrame(data, columns=["a", "b", "v"])
    df = create_local_dataframe(spark, data, "a string, b string, v double")
    effects_df = fit_ridge_effects(df, ["a", "b"], F.col("v"), min_count, 0.01)
    expected = _fit_dense_ridge(pdf, ["a", "b"], pdf.v, min_count, 0.01)
    assert {row[:3]: row[3] for row in rows(effects_df)} == pytest.approx(
        expected, abs=1e-9
    )


def _brute_force_frequent_itemsets(
    baskets: dict[int, list[str]], total: int
) -> dict[tuple, float]:
    ids_by_item: dict[str, set] = {}
    for response_id, items in baskets.items():
        for item in items:
            ids_by_item.setdefault(item, set()).add(response_id)
    lift_by_itemset, stack = {}, [((), set(baskets))]
    while stack:
        itemset, ids = stack.pop()
        if len(itemset) > 1:
            lift = (
                len(ids)
                / total
                / math.prod(len(ids_by_item[item]) / total for item in itemset)
            )
            lift_by_itemset[",".join(itemset), len(itemset), len(ids)] = lift
        candidates = [
            ((*itemset, item), ids & ids_by_item[item])
            for item in ids_by_item
            if (item,) > itemset[-1:]
        ]
        stack += [
            candidate for candidate in candidates if 20 * len(candidate[1]) >= total
        ]
    return lift_by_itemset


def test_frequent_itemsets_match_brute_force_search(spark, any_dir):
    expected = _brute_force_frequent_itemsets(
        ticks(any_dir), len(read_current_responses(any_dir))
    )
    assert {
        row[:3]: row[3] for row in rows(queries.frequent_option_sets(spark, any_dir))
    } == pytest.approx(expected)


def test_finds_large_itemset_at_exact_minimum_support(spark):
    survey = make_small_survey(
        spark,
        list("abcdefg"),
        [tuple("1111110")] * 3 + [tuple("1000001")] * 2 + [()] * 55,
    )
    expected = sorted(
        (",".join(items), 3)
        for size in range(2, 7)
        for items in combinations("abcdef", size)
    )
    assert (
        rows(option_sets.find_frequent_itemsets(survey).select("option_set", "n"))
        == expected
    )


def test_locally_frequent_itemsets_are_counted_across_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(option_sets, "RESPONSES_PER_BLOCK", 50)
    monkeypatch.setattr(option_sets, "SETS_PER_CHUNK", 16)
    rng, options = random.Random(7), "abcdefgh"
    baskets = [{option for option in options if rng.random() < 0.4} for _ in range(300)]
    survey = make_small_survey(
        spark,
        list(options),
        [[str(int(name in basket)) for name in options] for basket in baskets],
    )
    counts = Counter(
        items
        for basket in baskets
        for n in range(2, 9)
        for items in combinations(sorted(basket), n)
    )
    expected = sorted((",".join(items), n) for items, n in counts.items() if n >= 15)
    assert (
        rows(option_sets.find_frequent_itemsets(survey).select("option_set", "n"))
        == expected
    )


def test_generates_millions_of_itemsets_on_executors(spark):
    survey = make_small_survey(
        spark, [f"option {i}" for i in range(22)], [("1",) * 22] * 100
    )
    assert option_sets.find_frequent_itemsets(survey).count() == 2**22 - 23


def test_salary_imputation_outperforms_median_baseline(spark, any_dir):
    responses = read_current_responses(any_dir)
    result = to_pandas_by_response_id(queries.salary_imputation(spark, any_dir))
    np.testing.assert_array_equal(result.salario_estimado, responses.salario)
    assert list(result.held_out) == list(responses.index % 5 == 0)
    assert set(result.predicted_salary) <= {band.value for band in q.SALARY_BANDS}
    holdout = result[result.held_out].dropna()
    if len(holdout) >= 500:
        baseline = result.salario_estimado[~result.held_out].median()
        errors = [
            (holdout.salario_estimado - pred).abs().mean()
            for pred in (holdout.predicted_salary, baseline)
        ]
        assert errors[0] <= 0.6 * errors[1]


def test_llm_adoption_model_meets_auc_threshold(spark, any_dir):
    result = to_pandas_by_response_id(queries.llm_adoption_model(spark, any_dir))
    assert list(result.index) == list(read_current_responses(any_dir).index)
    assert result.probability.between(0, 1).all()
    if result.uses_llm[result.held_out].count() >= 300:
        assert compute_roc_auc(result, "uses_llm") >= 0.72


def test_autocoding_classifies_free_text_titles_into_roles(spark, any_dir):
    result = to_pandas_by_response_id(queries.role_autocoding(spark, any_dir))
    class_counts = result.cargo[~result.held_out].value_counts()
    assert set(result.predicted_cargo) <= set(class_counts[class_counts >= 30].index)
    assert (
        result.cargo.to_dict()
        == read_current_responses(any_dir)[q.ROLE][result.index].to_dict()
    )
    assert (result.groupby("title_key").predicted_cargo.nunique() == 1).all() and (
        result.title_key != ""
    ).all()
    holdout = result[result.held_out].dropna()
    if len(holdout) >= 500:
        assert (holdout.cargo == holdout.predicted_cargo).mean() >= 0.75


def test_autocoding_predicts_majority_class_for_unseen_titles_and_null_without_classes(
    spark,
):
    answers = [("zzz", "B")] + [("Analista Jr", "A")] * 9 + [("Gerente", "B")] * 5
    survey = make_small_survey(
        spark, ["title", "role"], [*answers, ("GERENTE sênior", None), ("?", "A")]
    )
    predictions = dict(
        rows(autocode(survey, "title", "role", 3).select("text", "prediction"))
    )
    assert predictions == {
        "zzz": "A",
        "analista jr": "A",
        "gerente": "B",
        "gerente senior": "B",
    }
    assert rows(
        autocode(survey, "title", "role", 99).select("prediction").distinct()
    ) == [(None,)]


@pytest.mark.parametrize(
    "learn",
    [
        lambda survey: predict_flag(survey, ["x"], as_flag(survey.answer("y"))),
        lambda survey: predict_band(
            survey, ["x"], survey.answer("y").cast("int") + 1, [1, 2]
        ),
        lambda survey: autocode(survey, "x", "y", 5),
    ],
    ids=["flag", "band", "autocode"],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, learn):
    original = [
        ("held" if i % 10 == 0 else "ab"[i % 2], str(i % 2)) for i in range(600)
    ]
    flipped = [
        (x, str(1 - int(y)) if i % 5 == 0 else y) for i, (x, y) in enumerate(original)
    ]
    before, after = (
        rows(learn(make_small_survey(spark, ["x", "y"], data)).drop("label"))
        for data in (original, flipped)
    )
    assert before == after and before[1][-1] > before[2][-1]


def test_segments_are_compact_and_independent_of_partitioning(spark, any_dir, settings):
    baskets = ticks(any_dir)
    result = to_pandas_by_response_id(queries.respondent_segments(spark, any_dir))
    assert result.ticked.to_dict() == {
        response_id: len(options) for response_id, options in baskets.items()
    }
    if len(result) < 500:
        return
    options = sorted({option for basket in baskets.values() for option in basket})
    features = np.array(
        [[option in basket for option in options] for basket in baskets.values()], float
    )
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.75 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.99
    with settings(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    ):
        assert to_pandas_by_response_id(
            queries.respondent_segments(spark, any_dir)
        ).equals(result)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    survey = make_small_survey(
        spark, ["a", "b"], [("1", "0"), ("1", ""), ("0", "1"), ("0", "0")]
    )
    first, second, third = (
        row.segment
        for row in segment_respondents(survey).orderBy("response_id").collect()
    )
    assert first == second != third


def test_alias_match_model_meets_auc_threshold(spark, any_dir):
    body = """SELECT review_id, least(a.survey_id, b.survey_id) % 5 = 0, same_question FROM alias_reviews
              JOIN archive_columns a ON (a.wave_id, a.column_no) = (wave_id_a, column_no_a)
              JOIN archive_columns b ON (b.wave_id, b.column_no) = (wave_id_b, column_no_b) ORDER BY review_id"""
    result = rows(queries.alias_match_model(spark, any_dir))
    assert [row[:3] for row in result] == fetch_sql_rows(
        any_dir, statement("archive_columns", body=body)
    )
    assert all(0 <= row[3] <= 1 for row in result)
    if len(result) >= 500:
        predictions = pd.DataFrame(
            result, columns=["review_id", "held_out", "same_question", "probability"]
        )
        assert compute_roc_auc(predictions, "same_question") >= 0.9


def test_alias_scores_ignore_pair_order_and_holdout_labels_in_session_with_observation(
    spark, awkward_dir
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    waves = read_archive(spark, awkward_dir)
    reviews_df = read_table(spark, awkward_dir, "alias_reviews")
    baseline_df = score_reviews(waves, reviews_df).drop("same_question")
    is_held_out = F.col("review_id").isin(
        [row.review_id for row in baseline_df.where("held_out").collect()]
    )
    swapped_cols = {
        f"{name}_{a}": F.col(f"{name}_{b}")
        for name in ("wave_id", "column_no")
        for a, b in ("ab", "ba")
    }
    modified_df = reviews_df.withColumns(
        {**swapped_cols, "same_question": F.col("same_question") != is_held_out}
    )
    assert rows(score_reviews(waves, modified_df).drop("same_question")) == rows(
        baseline_df
    )


def test_recovers_known_themes_from_synthetic_comments(spark):
    # Each synthetic comment samples one topic's words, plus stop words and optionally a word shared by all topics.
    rng = random.Random(6)
    topics = [
        ["salário", "bônus", "piso", "aumento"],
        ["ônibus", "casa", "remoto", "trânsito"],
        ["aula", "curso", "livro"],
    ]
    topic_ids = [0, 0, 0, 1, 1, 1, 2, 2] * 30
    comments = [
        (" de ".join([*rng.sample(topics[topic], 3), *["piorou"] * rng.randint(0, 1)]),)
        for topic in topic_ids
    ]
    survey = make_small_survey(
        spark,
        ["text"],
        [*comments, ("👍",), ("Não!",), (None,), ("",)],
        waves=("b", "a"),
    )
    result = compute_theme_shares(survey, "text", "portuguese").collect()

    def get_counts_by_wave(word: str) -> dict[str, int]:
        return {
            row.ano_pesquisa: row.n
            for row in result
            if word in (row.top_words or "none")
        }

    assert (
        get_counts_by_wave("salario")
        == get_counts_by_wave("piso")
        == {"b": 60, "a": 30}
    )
    assert get_counts_by_wave("remoto") == {"b": 30, "a": 60}
    assert get_counts_by_wave("curso") == {"b": 30, "a": 30}
    assert get_counts_by_wave("none") == {"b": 1, "a": 1}
    assert {
        row.share_change for row in result if "remoto" in (row.top_words or "")
    } == {None, 30 / 121}


def test_recovers_minority_theme_with_large_vocabulary(spark):
    # Each synthetic comment samples eight words from one topic's 300-word vocabulary.
    rng = random.Random(7)
    sizes = [1500, 1500, 1500, 1500, 600]
    topics = [[f"t{topic}w{i}" for i in range(300)] for topic in range(5)]
    comments = [
        (" ".join(rng.sample(words, 8)),)
        for words, size in zip(topics, sizes)
        for _ in range(size)
    ]
    result = compute_theme_shares(
        make_small_survey(spark, ["text"], comments), "text", "portuguese"
    ).collect()
    assert sorted((row.top_words[:2], row.n) for row in result) == [
        (f"t{topic}", n) for topic, n in enumerate(sizes)
    ]


def test_every_comment_is_counted_once(spark, any_dir):
    expected = (
        read_current_responses(any_dir)
        .dropna(subset="comentario_livre")
        .ano_pesquisa.value_counts()
        .to_dict()
    )
    assert (
        dict(
            queries.comment_themes(spark, any_dir)
            .groupBy("ano_pesquisa")
            .sum("n")
            .collect()
        )
        == expected
    )
