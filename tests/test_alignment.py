"""Tests for resolving a survey's layout and using it to align responses."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from surveywaves import Survey, Wave, resolve_layout
from surveywaves.operators.alignment import align_wave, union_tables
from surveywaves.operators.crosswalk import Crosswalk
from surveywaves.operators.quality import profile_questions
from surveywaves.session import create_local_dataframe
from surveywaves.sources.raw import wave_from_records
from surveywaves.sources.storage import write_table
from surveywaves.sources.tables import SCHEMAS, read_survey
from tests.compare import rows

OLD_WAVE = Wave(
    "old",
    "tuple",
    (
        "('P2 ', 'Nível')",
        "id",
        "('P3', 'Onde?')",
        "('P4', 'C#')",
        "('P5', '?')",
        "Setor",
    ),
)
NEW_WAVE = Wave(
    "new", "prefixed", ("0_ID", "1_local", "1_local", "2_nivel", "3_C#", "4_C++", "5_")
)


def test_only_keys_found_once_in_every_wave_become_questions(spark):
    layout = resolve_layout(spark, [OLD_WAVE, NEW_WAVE])
    assert list(layout.positions.items()) == [("nivel", (0, 3)), ("id", (1, 0))]
    assert layout.complete_keys == ["nivel", "id", "c"]
    assert layout.of_incomplete_keys().positions == {
        "local": (None, None),
        "onde": (2, None),
        "setor": (5, None),
    }


def test_alias_resolves_to_first_matching_column_or_null_if_unmapped(spark):
    aliases = {
        "local_atual": {"old": "('P3', 'Onde?')", "new": "1_local"},
        "so_novo": {"new": "4_C++", "gone": "x"},
    }
    layout = resolve_layout(spark, [OLD_WAVE, NEW_WAVE], aliases)
    assert layout.aliases == ["local_atual", "so_novo"]
    assert [layout.positions[name] for name in layout.aliases] == [(2, 1), (None, 5)]


@pytest.mark.parametrize(
    ("waves", "aliases", "message"),
    [
        (
            [OLD_WAVE, NEW_WAVE],
            {"local_atual": {"new": "1_Local"}},
            "which wave 'new' lacks",
        ),
        ([OLD_WAVE, NEW_WAVE], {"Nivel": {}}, "name of another Silver column"),
        ([OLD_WAVE, NEW_WAVE], {"ano_pesquisa": {}}, "name of another Silver column"),
        ([OLD_WAVE, OLD_WAVE], {}, "must be unique"),
    ],
)
def test_rejects_invalid_layout_config(spark, waves, aliases, message):
    with pytest.raises(ValueError, match=message):
        resolve_layout(spark, waves, aliases)


@given(
    st.lists(
        st.lists(st.sampled_from("abcA?"), min_size=2, max_size=5),
        min_size=2,
        max_size=4,
    )
)
def test_layout_matches_crosswalk_for_any_number_of_waves(spark, headers):
    occurrences = {
        key: {"".join(wave).lower().count(key) for wave in headers} for key in "abc"
    }
    complete_keys = sorted(
        key for key, counts in occurrences.items() if 0 not in counts
    )
    safe_keys = sorted(key for key, counts in occurrences.items() if counts == {1})

    layout = resolve_layout(
        spark,
        [
            Wave(str(index), "prefixed", tuple(wave))
            for index, wave in enumerate(headers)
        ],
    )
    assert (sorted(layout.complete_keys), sorted(layout.safe_keys)) == (
        complete_keys,
        safe_keys,
    )
    waves = [(index, 1, index, "prefixed", wave) for index, wave in enumerate(headers)]
    archive_df = create_local_dataframe(spark, waves, SCHEMAS["archive_waves"])
    statuses_df = Crosswalk.of(archive_df).questions.select(
        "pergunta_normalizada", "status"
    )
    assert dict(statuses_df.collect()) == {
        match.key: match.status for match in layout.matches
    }


def test_alignment_preserves_cell_values_across_column_positions(spark):
    records = [
        ("old", [" Pleno", "a"]),
        ("old", [" Pleno", "a"]),
        ("new", ["b", "", "", " ", "", "", "", "surplus"]),
        ("new", ["", "short"]),
        ("pilot", ["c"]),
    ]
    records_df = create_local_dataframe(
        spark, records, "ano_pesquisa string, cells array<string>"
    )
    survey = Survey(records_df, resolve_layout(spark, [OLD_WAVE, NEW_WAVE]))
    assert rows(survey.silver()) == [
        (" ", "b", "new"),
        *[(" Pleno", "a", "old")] * 2,
        (None, None, "new"),
    ]
    assert rows(survey.silver(["setor"]).distinct()) == [(None, "new"), (None, "old")]
    assert rows(survey.undeclared) == [("pilot", ["c"])]


def test_union_of_aligned_waves_matches_silver(spark, awkward_dir):
    survey = read_survey(spark, awkward_dir)
    raw_waves = [
        wave_from_records(survey.records, wave) for wave in survey.layout.waves
    ]
    union_df = union_tables(
        [align_wave(raw.rows, survey.layout, raw.wave.label) for raw in raw_waves]
    )
    assert union_df.columns == survey.silver().columns
    assert rows(union_df) == rows(survey.silver())


def test_stored_silver_and_raw_records_give_same_analysis_results(
    spark, awkward_dir, tmp_path
):
    survey = read_survey(spark, awkward_dir)
    silver_df = write_table(
        survey.silver(keep=["response_id", "received_at"]), str(tmp_path / "silver")
    ).rows
    stored = Survey.from_silver(silver_df, survey.layout.labels)
    assert stored.layout.questions == survey.layout.questions
    assert rows(profile_questions(stored, stored.layout.questions)) == rows(
        profile_questions(survey, survey.layout.questions)
    )
    assert rows(stored.current(["nivel"])) == rows(survey.current(["nivel"]))
