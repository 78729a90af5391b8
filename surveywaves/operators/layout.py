"""Map each question of a survey to its source column in each wave."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from surveywaves.names import DELIVERY_COLUMNS, KEY, WAVE
from surveywaves.operators.crosswalk import (
    AMBIGUOUS,
    INCOMPLETE,
    SAFE,
    classify_key,
    build_keyed_columns,
)
from surveywaves.session import create_local_dataframe
from surveywaves.spec import Aliases, Wave

# A question's column number in each wave, or None where the wave has no such column.
Positions = tuple[int | None, ...]


@dataclass(frozen=True)
class KeyMatch:
    """A question key, its status, and its matching column numbers in each wave."""

    key: str
    status: str
    column_nos: tuple[tuple[int, ...], ...]

    @property
    def positions(self) -> Positions:
        """The key's column number in each wave, or None where the key is missing or duplicated."""
        return tuple(
            numbers[0] if len(numbers) == 1 else None for numbers in self.column_nos
        )


@dataclass(frozen=True)
class Layout:
    """The reconciled schema of a survey. Its size depends on the questionnaire, not the number of respondents."""

    waves: tuple[Wave, ...]
    positions: Mapping[str, Positions]
    matches: tuple[KeyMatch, ...]

    @property
    def labels(self) -> list[str]:
        return [wave.label for wave in self.waves]

    @property
    def questions(self) -> list[str]:
        """The Silver question columns: the safe keys in the first wave's order, then the aliases."""
        return list(self.positions)

    @property
    def safe_keys(self) -> list[str]:
        return [match.key for match in self.matches if match.status == SAFE]

    @property
    def aliases(self) -> list[str]:
        return self.without(*self.safe_keys)

    @property
    def complete_keys(self) -> list[str]:
        return [
            match.key for match in self.matches if match.status in (SAFE, AMBIGUOUS)
        ]

    def present(self, questions: Sequence[str]) -> list[str]:
        return [question for question in questions if question in self.positions]

    def without(self, *questions: str) -> list[str]:
        return [question for question in self.positions if question not in questions]

    def of_questions(self, questions: Sequence[str]) -> Layout:
        """Return a layout restricted to `questions`, ignoring any that are not in this layout."""
        return replace(
            self,
            positions={
                question: self.positions[question]
                for question in self.present(questions)
            },
        )

    def of_incomplete_keys(self) -> Layout:
        """Return a layout whose questions are the keys excluded from Silver because they are missing from a wave."""
        incomplete = {
            match.key: match.positions
            for match in self.matches
            if match.status == INCOMPLETE
        }
        return replace(self, positions=incomplete)


@lru_cache(maxsize=16)
def match_keys(spark: SparkSession, waves: tuple[Wave, ...]) -> tuple[KeyMatch, ...]:
    """Run the crosswalk for one survey and collect one row per key, since projections need the names on the driver.

    The result depends only on the headers, so it is cached per session and set of waves.
    """
    header_rows = [
        (wave_no, wave.header_style, wave.headers) for wave_no, wave in enumerate(waves)
    ]
    columns_df = build_keyed_columns(
        create_local_dataframe(
            spark,
            header_rows,
            "wave_no int, header_style string, headers array<string>",
        )
    )
    status = classify_key(
        F.size(F.collect_set("wave_no")), F.count("*"), F.lit(len(waves))
    )
    per_wave_aggs = [
        F.expr(f"collect_list(IF(wave_no = {wave_no}, column_no, NULL))")
        for wave_no in range(len(waves))
    ]
    matches = [
        KeyMatch(
            key, key_status, tuple(tuple(sorted(numbers)) for numbers in column_nos)
        )
        for key, key_status, *column_nos in columns_df.groupBy(KEY)
        .agg(status, *per_wave_aggs)
        .collect()
    ]
    return tuple(sorted(matches, key=lambda match: match.column_nos))


def _alias_position(name: str, wave: Wave, header: str | None) -> int | None:
    if header is not None and header not in wave.headers:
        raise ValueError(
            f"alias {name!r} names the header {header!r}, which wave {wave.label!r} lacks"
        )
    return None if header is None else wave.headers.index(header)


def resolve_layout(
    spark: SparkSession, waves: Sequence[Wave], aliases: Aliases | None = None
) -> Layout:
    """Reconcile the headers of `waves`, ordered oldest first, and apply the manual aliases.

    An alias maps to the first column that matches its header exactly, and is null in waves it has no entry for.
    Raises ValueError if an alias refers to a header missing from its wave or collides with another column name.
    """
    if len({wave.label for wave in waves}) < len(waves):
        raise ValueError("wave labels must be unique")
    matches = match_keys(spark, tuple(waves))
    positions = {
        match.key: match.positions for match in matches if match.status == SAFE
    }
    for name, headers in (aliases or {}).items():
        if name.lower() in {
            existing.lower() for existing in (*positions, WAVE, *DELIVERY_COLUMNS)
        }:
            raise ValueError(f"alias {name!r} has the name of another Silver column")
        positions[name] = tuple(
            _alias_position(name, wave, headers.get(wave.label)) for wave in waves
        )
    return Layout(tuple(waves), positions, matches)
