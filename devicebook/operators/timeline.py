"""Time-ordered operations on each key's events.

A window partitioned only by key would send all of a high-volume visitor's events to one task. Instead, events are
split into slices and windowed by key and slice. A second window, partitioned by key, then combines the slices
using only one or two rows from each. Timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from devicebook.functions.clock import MICROSECOND, epoch_micros, tumbling_window_start
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize

# Slice duration for operators that first aggregate events to one row per key and timestamp.
SLICE_DURATION = timedelta(minutes=15)


def changes(
    events_df: DataFrame, key: str, time_col: str, tiebreak_col: str, value_col: str
) -> DataFrame:
    """Return events where a key's non-null `value_col` changes, with the `previous` value (null for the first event).

    The slices are range partitions, which stay balanced no matter how many events share a key and timestamp.
    """
    sliced_df = events_df.repartitionByRange(key, time_col, tiebreak_col).withColumn(
        "_slice", spark_partition_id()
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col, tiebreak_col)
    flagged_df = sliced_df.withColumns(
        {
            "previous": lag(value_col).over(slice_window),
            "_closes": lead(time_col).over(slice_window).isNull(),
        }
    )
    has_changed = ~equal_null(value_col, "previous")
    is_boundary = isnull("previous") | col("_closes")
    # Only the first and last event of each slice are compared across slices.
    boundary_window = Window.partitionBy(
        key, when(~is_boundary, col("_slice"))
    ).orderBy(time_col, tiebreak_col)
    return (
        flagged_df.filter(is_boundary | has_changed)
        .withColumn(
            "previous", coalesce("previous", lag(value_col).over(boundary_window))
        )
        .filter(has_changed)
        .drop("_slice", "_closes")
    )


def as_of_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `latest` to each probe row: the last event for its key at or before its timestamp, or null.

    `latest` is a struct of the event's timestamp and `value_columns`, which also break ties, highest first.
    `probes_df` is scanned several times. Lookups are deduplicated by key and timestamp, so bursts can't skew a slice.
    """
    deduped_events_df = events_df.groupBy(key, time_col).agg(
        F.max(struct(time_col, *value_columns)).alias("latest")
    )
    probe_keys_df = (
        probes_df.select(key, time_col).distinct().withColumn("_probe", lit(True))
    )
    timeline_df = deduped_events_df.unionByName(probe_keys_df, allowMissingColumns=True)
    timeline_df = timeline_df.withColumn(
        "_slice", tumbling_window_start(time_col, SLICE_DURATION)
    )

    # Seed each probed slice with a null-timestamp row that carries forward the last event from earlier slices.
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows_df = (
        timeline_df.groupBy(key, "_slice")
        .agg(F.max("latest").alias("latest"), F.max("_probe").alias("_probed"))
        .withColumn("latest", F.max("latest").over(prior_slices_window))
        .filter("_probed")
        .drop("_probed")
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(asc_nulls_first(time_col))
    matches_df = (
        timeline_df.unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(slice_window))
        .filter("_probe")
        .select(struct(key, time_col).alias("_question"), "latest")
    )
    return (
        Dimension(matches_df, "_question")
        .join(probes_df.withColumn("_question", struct(key, time_col)))
        .drop("_question")
    )


def versions(
    updates_df: DataFrame, key: str, time_col: str, fields: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of each key's `fields`, with a 1-based `version_no` and an `until` timestamp.

    `updates_df` has one row per key and timestamp, where null means a field is unchanged. A key's initial state
    is its row with a null timestamp; keys without that row produce no versions.
    """
    # Wrap the slice number in a struct so that the join is null-safe for rows without a timestamp.
    slice_id = struct(
        floor(epoch_micros(time_col) / (SLICE_DURATION // MICROSECOND)).alias("number")
    )
    sliced_df = materialize(updates_df.withColumn("_slice", slice_id), "updates")
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy("_slice")
    prior_slices_window = key_window.rowsBetween(Window.unboundedPreceding, -1)

    last_value_aggs = [
        F.max(when(isnotnull(name), struct(time_col, name)))[name].alias(name)
        for name in fields
    ]
    initial_state = struct(
        *[
            last(name, ignorenulls=True).over(prior_slices_window).alias(name)
            for name in fields
        ]
    )
    initial_states_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*last_value_aggs)
        .select(
            key,
            "_slice",
            initial_state.alias("_opening"),
            first("_slice.number").over(key_window).alias("_first"),
        )
        .filter(isnull("_first"))
    )
    forward_filled = {
        name: coalesce(
            last(name, ignorenulls=True).over(slice_window), f"_opening.{name}"
        )
        for name in fields
    }
    states_df = (
        sliced_df.join(initial_states_df, [key, "_slice"])
        .withColumns(forward_filled)
        .withColumn(
            "_previous", coalesce(lag(struct(*fields)).over(slice_window), "_opening")
        )
        .filter(isnull(time_col) | ~equal_null(struct(*fields), "_previous"))
    )
    states_df = materialize(
        states_df.select(key, "_slice", time_col, *fields), "states"
    )

    boundaries_df = (
        states_df.groupBy(key, "_slice")
        .agg(count("*").alias("_states"), F.min(time_col).alias("_begin"))
        .withColumns(
            {
                "_earlier": F.sum("_states").over(prior_slices_window),
                "_next": lead("_begin").over(key_window),
            }
        )
    )
    version_no = (
        (zeroifnull("_earlier") + row_number().over(slice_window))
        .cast("int")
        .alias("version_no")
    )
    valid_until = coalesce(lead(time_col).over(slice_window), "_next").alias("until")
    return states_df.join(boundaries_df, [key, "_slice"]).select(
        key, version_no, *fields, time_col, valid_until
    )


def with_session_start(intervals_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add `session_start`, starting a new session after inactivity longer than `gap`.

    Each row summarises one key's events within one `slice`, given by `tumbling_window_start(time, gap)`, with their
    `first_time` and `last_time`. A slice is only `gap` wide, so it can't be split between sessions.
    """
    time_aggs = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    session_starts_df = with_session_start_unskewed(
        intervals_df.groupBy(key, "slice").agg(*time_aggs), key, gap
    )
    return intervals_df.join(
        session_starts_df.select(key, "slice", "session_start"), [key, "slice"]
    )


def with_session_start_unskewed(
    intervals_df: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Like `with_session_start`, for input without hot keys. A single shuffle sends each key's rows to one task."""
    key_window = Window.partitionBy(key).orderBy("first_time")
    previous_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        col("first_time") - previous_end <= lit(gap), None
    ).otherwise(col("first_time"))
    flagged_df = intervals_df.withColumn("session_start", new_session_start)
    return flagged_df.withColumn(
        "session_start", F.max("session_start").over(key_window)
    )


def with_sliding_window_counts(
    events_df: DataFrame, keys: Sequence[str], time_col: str, duration: timedelta
) -> DataFrame:
    """For each key and timestamp t, count the `events` at t and the `span_events` in [t, t + `duration`)."""
    duration_micros = duration // MICROSECOND
    slice_micros = max(SLICE_DURATION, duration) // MICROSECOND
    slice_id = floor(col("_micros") / slice_micros)
    # Replicate rows near the start of a slice into the previous slice, whose last windows include them.
    target_slices = sequence(
        floor((col("_micros") - duration_micros) / slice_micros), slice_id
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_micros")
    # Subtracting two cumulative sums takes linear time, whereas a sliding frame is recomputed for every row.
    count_before_end = F.sum("events").over(
        slice_window.rangeBetween(Window.unboundedPreceding, duration_micros - 1)
    )
    count_before_start = F.sum("events").over(slice_window) - col("events")
    return (
        events_df.groupBy(*keys, time_col)
        .agg(count("*").alias("events"))
        .withColumn("_micros", epoch_micros(time_col))
        .withColumn("_slice", explode(target_slices))
        .withColumn("span_events", count_before_end - count_before_start)
        .filter(col("_slice") == slice_id)
        .drop("_micros", "_slice")
    )
