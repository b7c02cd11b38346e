"""Time arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone.

Spark's `date_trunc`, `unix_micros` and `timestampdiff` first interpret such timestamps in the session
time zone, which shifts results around daylight-saving transitions.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, lit, unix_micros, window
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from devicebook.functions.text import as_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1)


def instant(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. `F.lit` would create a TIMESTAMP_LTZ instead."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day(value: date | None) -> Column:
    """Create a date literal that keeps its type even when null."""
    return lit(value and value.isoformat()).cast("date")


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a date column is in `dates`, where None matches null. Supports partition pruning."""
    return col(column).isin(*[day(value) for value in dates if value]) | (
        isnull(column) & lit(None in dates)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since the Unix epoch."""
    return (seconds_between(instant(_EPOCH), timestamp) * 1_000_000).cast("long")


def tumbling_window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window. Spark drops rows with a null timestamp."""
    return window(timestamp, f"{duration // MICROSECOND} microseconds").start


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key whose ascending order puts the latest timestamp first."""
    return instant(_EPOCH) - as_column(timestamp)


def as_utc(value: Column, data_type: DataType) -> Column:
    """Convert a source time column of any type to a UTC TIMESTAMP_NTZ."""
    if isinstance(data_type, TimestampType):
        return instant(_EPOCH) + lit(MICROSECOND) * unix_micros(value)
    return value.cast("timestamp_ntz")


def on_or_after(value: Column, data_type: DataType, start_date: date) -> Column:
    """Check whether a column's UTC date is on or after `start_date`.

    Date and timestamp columns are compared with a literal of their own type, enabling partition and row group pruning.
    """
    if isinstance(data_type, TimestampType):
        return value >= expr(f"TIMESTAMP_LTZ '{start_date.isoformat()} 00:00:00Z'")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return value >= day(start_date).cast(data_type)
    return value.cast("date") >= day(start_date)
