"""Deployment-specific settings: file patterns, date range, check thresholds and segment rules."""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from pathlib import Path
from typing import Any

from martwright.plans.marts import FIRST_DAY, LAST_DAY
from martwright.plans.retention import SEGMENT_RULES
from martwright.plans.validation import Thresholds
from martwright.sources.schemas import SOURCES, Source, get_sources_by_name


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run. `file_patterns` maps a source name to a file name regex.

    `declared_sources` maps each additional source name to its `pattern` and `start_date`, both optional.
    """

    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY
    thresholds: Thresholds = Thresholds()
    segment_rules: Mapping[str, str] = field(default_factory=SEGMENT_RULES.copy)
    file_patterns: Mapping[str, str] = field(default_factory=dict)
    declared_sources: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = set(self.file_patterns) - {source.name for source in SOURCES}
        if unknown:
            raise ValueError(
                f"file patterns for unknown sources: {', '.join(sorted(unknown))}"
            )

    def sources(self, names: Collection[str] | None = None) -> list[Source]:
        """Return the named sources (all by default) with this deployment's file patterns applied."""
        return [
            replace(source, pattern=self.file_patterns.get(source.name))
            for source in get_sources_by_name(names)
        ]

    def sources_to_infer(self) -> list[Source]:
        """Return the declared sources, whose schemas must be inferred from their files."""
        return [
            Source(name, **options) for name, options in self.declared_sources.items()
        ]

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from TOML. All fields are optional; the expected day count defaults to the date range length."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        day_count = (
            config.get("last_day", LAST_DAY) - config.get("first_day", FIRST_DAY)
        ).days + 1
        thresholds = Thresholds(**{"days": day_count, **config.get("thresholds", {})})
        return cls(**{**config, "thresholds": thresholds})
