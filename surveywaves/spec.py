"""Survey configuration: waves, manual column aliases and answer bands."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

# Output column -> wave label -> exact source header for that column in that wave.
Aliases = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Wave:
    """One edition of a survey and its header row. `header_style` is `tuple` or `prefixed`."""

    label: str
    header_style: str
    headers: tuple[str, ...]


@dataclass(frozen=True)
class WaveFolder:
    """The location of a wave's CSV files."""

    label: str
    header_style: str
    path: str


@dataclass(frozen=True)
class Band:
    """A range answer from `floor` (exclusive) to `top` (inclusive), with `value` as its point estimate."""

    label: str
    value: int
    floor: int = 0
    top: int | None = None


@dataclass(frozen=True)
class SurveySpec:
    """Configuration for a run over raw files. Waves are listed oldest first."""

    waves: tuple[WaveFolder, ...]
    aliases: Aliases = field(default_factory=dict)
    bands: tuple[Band, ...] = ()

    def __post_init__(self) -> None:
        if not self.waves:
            raise ValueError("a survey needs at least one wave")

    @property
    def styles(self) -> dict[str, str]:
        """Header styles keyed by wave label, oldest first."""
        return {wave.label: wave.header_style for wave in self.waves}

    @classmethod
    def from_json(cls, text: str) -> SurveySpec:
        config = json.loads(text)
        return cls(
            waves=tuple(WaveFolder(**wave) for wave in config["waves"]),
            aliases=config.get("aliases", {}),
            bands=tuple(Band(**band) for band in config.get("bands", ())),
        )
