"""Tests for the crosswalk and its audits on a small survey with hand-calculated expected results."""

from __future__ import annotations

import pytest

from surveywaves.operators import audit
from surveywaves.operators.crosswalk import Crosswalk
from surveywaves.operators.drift import compute_questionnaire_drift
from surveywaves.operators.families import build_wording_families
from surveywaves.session import create_local_dataframe
from surveywaves.sources.tables import SCHEMAS
from tests.compare import rows

FIRST_WAVE_HEADERS = [
    "id",
    "('P1 ', 'Forma de trabalho?')",
    "('P2', 'Bancos')",
    "('P2_1', 'Outros')",
    "('P3', 'Bônus')",
]
SECOND_WAVE_HEADERS = [
    "0_id",
    "1_modelo_de_trabalho",
    "2_bancos",
    "2.1_Outros",
    "3_bonus",
    "3.1_outros",
]
THIRD_WAVE_HEADERS = ["1_Bancos", "1.1_Outros", "2_Modelo de trabalho", "0_ID", "9_?"]


@pytest.fixture(scope="module")
def crosswalk(spark) -> Crosswalk:
    waves = [
        (30, 7, 10, "prefixed", THIRD_WAVE_HEADERS),
        (10, 7, 1, "tuple", FIRST_WAVE_HEADERS),
        (20, 7, 2, "prefixed", SECOND_WAVE_HEADERS),
    ]
    return Crosswalk.materialized(
        create_local_dataframe(spark, waves, SCHEMAS["archive_waves"])
    )


def test_complete_keys_are_either_safe_or_ambiguous(crosswalk):
    assert rows(crosswalk.complete_questions()) == [
        (7, "bancos", 3, 3),
        (7, "id", 3, 3),
        (7, "outros", 3, 4),
    ]
    assert rows(crosswalk.ambiguous_questions()) == [(7, 20, "outros", 2, "3,5")]
    assert rows(crosswalk.summary()) == [(7, 3, 16, 6, 3, 1, 2, 2)]


def test_silver_preserves_first_wave_column_order(crosswalk):
    last_wave_df = crosswalk.safe_questions().filter("wave_id = 30")
    assert rows(last_wave_df) == [(7, 30, "bancos", "c0", 2), (7, 30, "id", "c3", 1)]


def test_audit_prioritises_keys_missing_from_first_wave(crosswalk):
    assert rows(audit.lost_questions(crosswalk)) == [
        (7, "bonus", 10, "1,2", "1:('P3', 'Bônus') | 2:3_bonus", 2),
        (
            7,
            "modelo de trabalho",
            1,
            "2,10",
            "2:1_modelo_de_trabalho | 10:2_Modelo de trabalho",
            1,
        ),
    ]


def test_suggests_reworded_header_as_alias(crosswalk):
    assert rows(audit.suggest_aliases(crosswalk)) == [
        (7, "modelo de trabalho", 1, 10, 1, FIRST_WAVE_HEADERS[1], 2 / 4)
    ]


def test_option_is_recoverable_only_with_same_parent_in_every_wave(crosswalk):
    assert rows(
        audit.qualify_by_parent(crosswalk).select(
            "wave_id", "column_no", "parent_key", "recoverable"
        )
    ) == [
        (10, 3, "bancos", True),
        (20, 3, "bancos", True),
        (20, 5, "bonus", False),
        (30, 1, "bancos", True),
    ]


def test_drift_counts_added_removed_kept_moved_and_recoded_keys_and_reused_codes(
    crosswalk,
):
    assert rows(compute_questionnaire_drift(crosswalk.waves)) == [
        (20, 7, 10, 1, 1, 4, 0, 3, 0),
        (30, 7, 20, 0, 1, 4, 3, 2, 2),
    ]


def test_wording_families_use_latest_review_decision_per_pair(spark, crosswalk):
    reviews = [
        (1, 10, 1, 20, 1, True, "2024-02-01T00:00:00Z"),
        (2, 20, 1, 10, 1, False, "2024-01-01T00:00:00Z"),
        (3, 10, 4, 30, 3, True, "2024-01-01T00:00:00Z"),
        (4, 30, 3, 10, 4, False, "2024-01-01T00:00:00Z"),
        (5, 10, 1, 20, 1, None, "2024-03-01T00:00:00Z"),
    ]
    assert rows(
        build_wording_families(
            crosswalk, create_local_dataframe(spark, reviews, SCHEMAS["alias_reviews"])
        )
    ) == [
        (7, "forma de trabalho", "forma de trabalho", 2, 3, True),
        (7, "modelo de trabalho", "forma de trabalho", 2, 3, True),
    ]
