"""Export job configuration: input and output locations, and handling of invalid input."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self


@dataclass(frozen=True)
class Settings:
    """Export job settings. Paths may be on any file system that Spark can access.

    landing:        raw downloaded lines, partitioned by day and run
    quarantine:     lines that are not valid events, partitioned by day and run
    exports:        the daily CSV exports
    history:        the full-history CSV export
    progress:       saved progress of the incremental job
    template:       a ``;``-delimited file whose header lists the standard paths; if unset, the built-in ones apply
    vocabulary:     a stored path vocabulary; pins the exported indicator columns regardless of the observed labels
    destinations:   the delivery URI for each cloud target
    export_url:     the provider's export endpoint; if unset, the daily job processes already landed data
    retention_days: how many days landed data is retained
    strict:         fail on an invalid line instead of quarantining it
    require_columns: block the export of a run missing a required feature property, instead of only logging it
    """

    landing: str
    quarantine: str
    exports: str
    history: str
    progress: str
    template: str | None = None
    vocabulary: str | None = None
    destinations: Mapping[str, str] = field(default_factory=dict)
    export_url: str | None = None
    retention_days: int | str = 5
    strict: bool = False
    require_columns: bool = False

    @classmethod
    def under(cls, root: str, **overrides) -> Self:
        """Create settings with each folder directly under ``root``, unless overridden."""
        folders = ("landing", "quarantine", "exports", "history", "progress")
        return cls(**{**{name: f"{root}/{name}" for name in folders}, **overrides})

    @classmethod
    def load(cls, path: str) -> Self:
        """Load settings from a TOML file containing ``root`` and optional field overrides."""
        with open(path, "rb") as file:
            return cls.under(**tomllib.load(file))
