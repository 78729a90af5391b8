"""Tests for analyses on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveywaves import Survey, Wave, resolve_layout
from surveywaves.labour.analyses import pay_gap
from surveywaves.operators.associations import compute_associations
from surveywaves.operators.bands import compute_band_cube, with_percentile_rank
from surveywaves.operators.cleaning import build_cleaned_silver
from surveywaves.operators.crosstabs import (
    count_listed_options,
    compute_option_contrast,
)
from surveywaves.operators.drift import (
    compute_answer_drift,
    match_successors_by_answers,
)
from surveywaves.operators.fieldwork import count_break_offs, count_panel_transitions
from surveywaves.operators.quality import find_duplicate_responses
from surveywaves.session import create_local_dataframe
from tests.compare import rows
from tests.made_up import make_small_survey


def test_matches_reworded_questions_and_ignores_unrelated_flags(spark):
    headers = {
        "old": ("forma de trabalho", "usa python", "viaja"),
        "new": ("modelo", "usa python hoje", "cozinha", "sonho"),
    }
    answers = [
        ("casa", "1", "1"),
        ("casa", "1", "1", "casa"),
        ("sede", "0", "0"),
        ("sede", "0", "0", "casa"),
    ]
    records_df = make_small_survey(spark, [], answers, waves=tuple(headers)).records
    layout = resolve_layout(
        spark, [Wave(label, "prefixed", names) for label, names in headers.items()]
    )
    assert rows(match_successors_by_answers(Survey(records_df, layout))) == [
        ("new", "forma de trabalho", "modelo", 2, 1.0),
        ("new", "usa python", "usa python hoje", 2, 1.0),
    ]


def test_break_offs_count_respondents_reaching_each_column(spark):
    survey = make_small_survey(
        spark,
        ["a", "b", "c"],
        [("1",), ("1", ""), ("1", "2"), ("1", "2", "3"), tuple("1234")],
    )
    assert rows(count_break_offs(survey)) == [
        ("w", 1, "b", 5, 1, 0.2),
        ("w", 2, "c", 4, 2, 0.5),
    ]


def test_adjusted_pay_gap_controls_for_role(spark):
    salaries = [("Feminino", "low", 100)] * 3 + [
        ("Feminino", "high", 300),
        ("Masculino", "low", 100),
        ("Outro", "low", 9),
    ]
    salaries += [("Masculino", "high", 300)] * 3
    schema = "ano_pesquisa string, nivel string, genero string, `cargo atual` string, salario_estimado int"
    gap_df = pay_gap(
        create_local_dataframe(
            spark, [("w", "Pleno", *row) for row in salaries], schema
        )
    )
    assert rows(gap_df) == [("w", "Pleno", 4, 4, 0.6, 1.0)]


def test_panel_transitions_exclude_shared_invite_links(spark):
    answers = [
        ("Júnior", "F"),
        ("Pleno", "F"),
        ("Pleno", "M"),
        ("Sênior", "M"),
        ("Pleno", "F"),
        ("Pleno", "F"),
    ]
    survey = make_small_survey(
        spark, ["nivel", "genero"], answers, waves=("old", "new")
    )
    records_df = survey.records.withColumn(
        "invite_id", F.expr("array(1, 1, 2, 9, 9, 9)[int(response_id)]")
    )
    transitions_df = count_panel_transitions(
        Survey(records_df, survey.layout), "nivel", "genero"
    )
    assert rows(transitions_df) == [
        ("old", "F", "Júnior", True, "Pleno", 1),
        ("old", "M", "Pleno", False, None, 1),
    ]


def test_listed_options_are_deduplicated_and_checked_against_flags(spark):
    survey = make_small_survey(
        spark,
        ["lista", "sql"],
        [("SQL, Go, sql", "1"), ("sql", "0"), (",", "1"), (None, "1")],
    )
    assert rows(count_listed_options(survey, "lista")) == [
        ("w", "go", 1, 2, None),
        ("w", "sql", 2, 2, 1),
    ]


def test_option_contrast_compares_selected_and_unselected_groups(spark):
    answers = [
        ("P", "1", "30"),
        ("P", "1.0", "50"),
        ("P", "0", "20"),
        ("P", "True", "99"),
        ("J", "1", "10"),
    ]
    survey = make_small_survey(spark, ["nivel", "sql", "pay"], answers)
    assert rows(
        compute_option_contrast(survey, "nivel", survey.answer("pay").cast("int"))
    ) == [("sql", "P", 2, 1, 30, 20, 2.0)]


def test_tied_values_have_same_percentile_rank(spark):
    df = create_local_dataframe(
        spark,
        [("a", 10), ("a", 20), ("a", 20), ("a", 40), ("a", None), ("b", 5)],
        "g string, v int",
    )
    tied_rows = [("a", 20, 4, 20, 0.5)] * 2
    expected = [
        ("a", 10, 4, 20, 0.125),
        *tied_rows,
        ("a", 40, 4, 20, 0.875),
        ("b", 5, 1, 5, 0.5),
    ]
    assert rows(with_percentile_rank(df, ["g"], "v")) == expected


def test_cube_distinguishes_null_answers_from_subtotals(spark):
    df = create_local_dataframe(
        spark, [("a", 10), ("a", 30), (None, 50), (None, None)], "g string, v int"
    )
    expected = [
        ("0", None, 4, 3, 30, 30.0),
        ("1", "a", 2, 2, 10, 20.0),
        ("1", None, 2, 1, 50, 50.0),
    ]
    assert rows(compute_band_cube(df, ["g"], "v")) == expected


def test_drift_measures_distribution_shift_and_ignores_number_format(spark):
    answers = [
        ("x", "1"),
        ("x", "1.0"),
        ("x", "0"),
        ("y", "0.0"),
        ("x", None),
        ("z", None),
        ("y", None),
        ("z", None),
    ]
    drift_df = compute_answer_drift(
        make_small_survey(spark, ["a", "b"], answers, waves=("old", "new")), ["a", "b"]
    )
    assert rows(drift_df.select("pergunta", "ano_pesquisa", "distance")) == [
        ("a", "new", 0.5),
        ("b", "new", 0.0),
    ]


def test_responses_differing_only_by_token_are_duplicates(spark):
    survey = make_small_survey(
        spark,
        ["id", "a", "b"],
        [("t1", "x", ""), ("t2", "X", None), ("t3", "x"), ("t4", "", "x")],
    )
    assert rows(
        find_duplicate_responses(survey, ["a", "b"]).drop("first_received_at")
    ) == [(0, "w", 2, 2, 1)]


def test_cleaning_deduplicates_before_standardising_labels(spark):
    survey = make_small_survey(
        spark,
        ["id", "nivel"],
        [("t1", "pleno"), ("t2", "Pleno"), ("t3", "Pleno"), ("t4", None)],
    )
    cleaned_df = build_cleaned_silver(
        survey, ["id", "nivel"], compared=["nivel"], labelled=["nivel"]
    )
    assert rows(cleaned_df) == [
        ("t1", "Pleno", "w"),
        ("t2", "Pleno", "w"),
        ("t4", None, "w"),
    ]


def test_cramers_v_ranges_from_independence_to_perfect_association(spark):
    columns = {
        "base": "xxxxyyyy",
        "same": "1 1.0 1 1 0 0 -0 0".split(),
        "half": "pppqpqqq",
        "free": "abababab",
    }
    columns |= {"flat": "kkkkkkkk", "open": "12345678"}
    result_df = compute_associations(
        make_small_survey(spark, list(columns), list(zip(*columns.values()))),
        4,
        min_responses=8,
    )
    strengths = dict(
        rows(result_df.filter("pergunta_a = 'base'").select("pergunta_b", "cramers_v"))
    )
    assert strengths == {
        "same": 1.0,
        "half": pytest.approx(0.5),
        "free": 0.0,
        "flat": None,
    }
