"""Find the user agents that a refresh needs to parse.

Events are first aggregated to one row per agent. Map-side aggregation handles the skew from the most
frequent agents, and each agent is compared with the lookup table and parsed only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from devicebook.functions.clock import as_utc, instant, on_or_after
from devicebook.functions.text import has_text
from devicebook.operators.joins import find_missing_keys
from devicebook.schema import AGENT, LAST_SEEN
from devicebook.settings import (
    SettingsError,
    SourceSettings,
    WatermarkSettings,
    presence_columns,
)
from devicebook.sources.sql import quote_name
from devicebook.sources.tables import open_table

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType, StringType)


@dataclass(frozen=True)
class Source:
    """An event table whose configured fields have been validated against its schema."""

    rows: DataFrame
    settings: SourceSettings

    def __post_init__(self) -> None:
        self._field(self.settings.agent_field, (StringType,))
        self._field(self.settings.timestamp_field, _TIME_TYPES)
        self._field(self.settings.partition_field, _TIME_TYPES)

    @classmethod
    def open(cls, spark: SparkSession, settings: SourceSettings) -> Source:
        """Open the configured table. Raises `SettingsError` if the table or one of its fields is missing."""
        return cls(open_table(spark, settings.table), settings)

    def sightings(self, since: date | None = None) -> DataFrame:
        """Return each event's agent and timestamp, optionally reading only partitions on or after `since`."""
        events_df = self.rows
        if since is not None:
            events_df = events_df.filter(
                on_or_after(
                    *self._field(self.settings.partition_field, _TIME_TYPES), since
                )
            )
        agent, _ = self._field(self.settings.agent_field, (StringType,))
        event_time = as_utc(*self._field(self.settings.timestamp_field, _TIME_TYPES))
        return events_df.select(agent.alias(AGENT), event_time.alias(LAST_SEEN))

    def _field(
        self, path: str, allowed_types: tuple[type, ...]
    ) -> tuple[Column, DataType]:
        data_type = self.rows.schema
        for part in path.split("."):
            if not isinstance(data_type, StructType) or part not in data_type.names:
                raise SettingsError(f"{self.settings.table} has no field {path}")
            data_type = data_type[part].dataType
        if not isinstance(data_type, allowed_types):
            raise SettingsError(
                f"field {path} of {self.settings.table} can't be of type {data_type.simpleString()}"
            )
        return col(quote_name(path)), data_type


def filter_usable_agents(df: DataFrame) -> DataFrame:
    """Drop rows with a null or blank agent, since they have nothing to parse."""
    return df.filter(has_text(AGENT))


def watermark(lookup_df: DataFrame) -> date | None:
    """Return the latest last-seen date in the lookup table.

    The value is collected eagerly because a literal enables file pruning on the source, while a subquery doesn't.
    """
    return lookup_df.agg(F.max(LAST_SEEN).cast("date")).collect()[0][0]


def get_start_partition(
    lookup_df: DataFrame, settings: WatermarkSettings, now: datetime
) -> date | None:
    """Return the first partition date to read for a refresh at `now`, or None if a full scan is needed."""
    eligible_df = (
        lookup_df.filter(col(LAST_SEEN) <= instant(now))
        if settings.ignore_future
        else lookup_df
    )
    watermark_date = watermark(eligible_df)
    return (
        watermark_date - timedelta(days=settings.lookback_days)
        if watermark_date
        else None
    )


def sightings(sources: Sequence[Source], since: date | None = None) -> DataFrame:
    """Union the agents and event timestamps from all sources, adding their presence columns."""
    flag_columns = presence_columns(source.settings for source in sources)
    source_dfs = [
        source.sightings(since).withColumns(
            {
                name: lit(name == source.settings.presence_column)
                for name in flag_columns
            }
        )
        for source in sources
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def last_seen(sources: Sequence[Source]) -> DataFrame:
    """Return each distinct agent in the sources with its latest timestamp, including null and blank agents."""
    events_df = sightings(sources)
    return events_df.groupBy(AGENT).agg(
        *[F.max(name).alias(name) for name in events_df.columns if name != AGENT]
    )


def find_missing_agents(events_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return each agent missing from the lookup with its latest timestamp. A null agent always counts as missing."""
    return find_missing_keys(events_df, lookup_df, [AGENT])


def find_new_agents_since_watermark(
    sources: Sequence[Source], lookup_df: DataFrame
) -> DataFrame:
    """Return missing agents from partitions on or after the watermark date, or no rows if there is no watermark."""
    since = watermark(lookup_df)
    return find_missing_agents(sightings(sources, since), lookup_df).filter(
        lit(since is not None)
    )


def get_stored_agents(lookup_df: DataFrame) -> DataFrame:
    """Return the distinct lookup keys, so that heavily repeated keys are deduplicated before any shuffle."""
    return lookup_df.select(AGENT).distinct()


def with_is_known(agents_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add an `is_known` flag. The input must already be aggregated to a few rows per agent."""
    known_df = get_stored_agents(lookup_df).withColumn("is_known", lit(True))
    return agents_df.join(known_df, AGENT, "left").fillna(False, ["is_known"])
