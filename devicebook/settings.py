"""Source, watermark and destination settings for a lookup refresh."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields
from datetime import datetime, timezone
from typing import Any

BATCH_SIZE = 10_000


class SettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid, or refers to something that doesn't exist."""


@dataclass(frozen=True)
class SourceSettings:
    """Settings for a source event table. Nested struct fields use dot notation, e.g. `context.agent`.

    Attributes:
        table: Catalog table name or Parquet path. Any value containing '/' is treated as a path.
        agent_field: Field containing the raw user agent string.
        timestamp_field: Field containing the event timestamp.
        partition_field: Field compared with the watermark. For an unpartitioned table, use a timestamp field.
        presence_column: Optional extra lookup column that flags whether the user agent appeared in this source.
    """

    table: str = ""
    agent_field: str = ""
    timestamp_field: str = ""
    partition_field: str = ""
    presence_column: str | None = None

    def __post_init__(self) -> None:
        _require_settings(
            self, "table", "agent_field", "timestamp_field", "partition_field"
        )


@dataclass(frozen=True)
class WatermarkSettings:
    """Watermark settings for an incremental refresh, which by default reads from the latest stored last-seen date.

    Attributes:
        lookback_days: Start this many days earlier, to pick up late-arriving hits in older partitions.
        ignore_future: Ignore last-seen timestamps after the run time. Otherwise a single timestamp from a
            clock set years ahead makes every later refresh find nothing.
    """

    lookback_days: int = 0
    ignore_future: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.lookback_days, int) or self.lookback_days < 0:
            raise SettingsError(
                "lookback_days must be a whole number that isn't negative"
            )


@dataclass(frozen=True)
class RefreshSettings:
    """Settings for refreshing a lookup table from its sources.

    Attributes:
        sources: Event tables to read user agents from.
        namespace: Namespace of the lookup table, created if it doesn't exist.
        table: Name of the lookup table within the namespace.
        location: Directory for the namespace if it isn't in the catalog yet. Defaults to one in the warehouse.
        batch_size: Number of user agents per batch.
        ordered_batches: Commit batches individually, oldest first, instead of in a single write.
        watermark: Controls where an incremental refresh starts reading.
        run_time: Logical run time in ISO format, in UTC unless an offset is given. Defaults to the current time.
        rebuild: Reparse all user agents in the sources and replace the lookup in a single step at the end.
        adopt_folder: Directory of existing files to register as the lookup if it isn't in the catalog, instead of
            starting from scratch.
    """

    sources: tuple[SourceSettings, ...] = ()
    namespace: str = ""
    table: str = ""
    location: str | None = None
    batch_size: int = BATCH_SIZE
    ordered_batches: bool = False
    watermark: WatermarkSettings = WatermarkSettings()
    run_time: str | None = None
    rebuild: bool = False
    adopt_folder: str | None = None

    def __post_init__(self) -> None:
        _require_settings(self, "sources", "namespace", "table")
        if not isinstance(self.batch_size, int) or self.batch_size < 1:
            raise SettingsError("batch_size must be a positive whole number")
        try:
            self.started_at()
        except (TypeError, ValueError) as error:
            raise SettingsError(f"run_time can't be {self.run_time!r}") from error

    def started_at(self) -> datetime:
        """Return the run time as a naive UTC datetime."""
        timestamp = (
            datetime.fromisoformat(self.run_time)
            if self.run_time
            else datetime.now(timezone.utc)
        )
        return (
            timestamp.astimezone(timezone.utc).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )

    @property
    def destination(self) -> str:
        return f"{self.namespace}.{self.table}"

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> RefreshSettings:
        """Build settings from parsed JSON, where `sources` is a list of objects and `watermark` is an object."""
        sources = tuple(
            _build_settings(SourceSettings, source)
            for source in values.get("sources", ())
        )
        watermark = _build_settings(WatermarkSettings, values.get("watermark", {}))
        return _build_settings(
            cls, {**values, "sources": sources, "watermark": watermark}
        )

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> RefreshSettings:
        """Build single-source settings from variables like `DEVICEBOOK_TABLE` and `DEVICEBOOK_SOURCE_AGENT_FIELD`."""
        values = _parse_env_settings(cls, "DEVICEBOOK", environment)
        values["sources"] = [
            _parse_env_settings(SourceSettings, "DEVICEBOOK_SOURCE", environment)
        ]
        values["watermark"] = _parse_env_settings(
            WatermarkSettings, "DEVICEBOOK_WATERMARK", environment
        )
        return cls.from_mapping(values)


def presence_columns(sources: Iterable[SourceSettings]) -> list[str]:
    """Return the distinct names of the extra lookup columns that flag which sources a user agent appeared in."""
    return list(
        dict.fromkeys(
            source.presence_column for source in sources if source.presence_column
        )
    )


def _parse_env_settings(
    settings_cls: type, prefix: str, environment: Mapping[str, str]
) -> dict[str, Any]:
    """Read a settings class's fields from environment variables, parsing numeric and boolean values."""
    values = {}
    for field in fields(settings_cls):
        raw_value = environment.get(f"{prefix}_{field.name.upper()}")
        if raw_value is None:
            continue
        try:
            values[field.name] = (
                json.loads(raw_value.lower())
                if isinstance(field.default, int)
                else raw_value
            )
        except json.JSONDecodeError as error:
            raise SettingsError(f"{field.name} can't be {raw_value!r}") from error
    return values


def _build_settings(settings_cls: type, values: Mapping[str, Any]) -> Any:
    if unknown_keys := values.keys() - {field.name for field in fields(settings_cls)}:
        raise SettingsError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return settings_cls(**values)


def _require_settings(settings: object, *names: str) -> None:
    if missing := [name for name in names if not getattr(settings, name)]:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
