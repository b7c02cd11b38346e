"""Replaying a schedule of refreshes to determine which agents each run inserted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from devicebook.functions.clock import day, instant
from devicebook.lookup.refresh import append_absent
from devicebook.lookup.worklist import get_start_partition, filter_usable_agents
from devicebook.parsing.records import Parser
from devicebook.schema import AGENT, LAST_SEEN, LOOKUP_SCHEMA
from devicebook.settings import WatermarkSettings
from devicebook.sources.scratch import materialize
from devicebook.sources.tables import create_table, refresh_and_read_table

# Maximum number of runs replayed per source scan. This limits the expression size, not the schedule length.
RUNS_PER_SCAN = 512


def get_run_times(triggers: DataFrame) -> list[datetime]:
    """Return the sorted, distinct publish times of scheduler messages, so duplicate deliveries trigger only one run."""
    return sorted(
        row[0] for row in triggers.select("published_at").distinct().collect()
    )


def replay_runs(
    hits: DataFrame,
    run_times: Sequence[datetime],
    parser: Parser,
    table: str,
    watermark: WatermarkSettings,
) -> DataFrame:
    """Refresh a new lookup at each of the ascending `run_times`, using the hits received before that time.

    Returns the lookup with `run_at`, the time of the run that inserted each agent.

    The watermark never decreases, so a hit excluded by the first run after its arrival is excluded by all
    later runs, and an included hit has its agent stored from then on. Each run therefore needs only
    the hits that arrived since the previous run, and one scan of the source serves hundreds of runs.
    """
    create_table(hits.sparkSession, table, LOOKUP_SCHEMA)
    processed_dfs = [hits.limit(0).select(AGENT, col("received_at").alias("run_at"))]
    for offset in range(0, len(run_times), RUNS_PER_SCAN):
        new_hits = (
            hits.filter(col("received_at") >= instant(run_times[offset - 1]))
            if offset
            else hits
        )
        processed_dfs.append(
            _replay(
                new_hits,
                run_times[offset : offset + RUNS_PER_SCAN],
                parser,
                table,
                watermark,
            )
        )
    insert_times = (
        reduce(DataFrame.union, processed_dfs)
        .groupBy(AGENT)
        .agg(F.min("run_at").alias("run_at"))
    )
    return refresh_and_read_table(hits.sparkSession, table).join(insert_times, AGENT)


def _replay(
    hits: DataFrame,
    run_times: Sequence[datetime],
    parser: Parser,
    table: str,
    watermark: WatermarkSettings,
) -> DataFrame:
    """Replay consecutive runs and return the agents in each run's scan range, with its `run_at`."""
    received_hits = filter_usable_agents(hits).filter(
        col("received_at") < instant(run_times[-1])
    )
    agents_by_run = received_hits.groupBy(
        _count_runs_before(run_times, 0, len(run_times) - 1).alias("run"),
        AGENT,
        "partition_date",
    )
    agents_by_run = materialize(
        agents_by_run.agg(F.max("event_ts").alias(LAST_SEEN)).sortWithinPartitions(
            "run"
        ),
        "arrivals",
    )
    latest_partitions = dict(
        agents_by_run.groupBy("run").agg(F.max("partition_date")).collect()
    )

    start_partitions = []
    since = None
    lookup_changed = True
    for run, run_time in enumerate(run_times):
        if run in latest_partitions:
            if lookup_changed or watermark.ignore_future:
                since = get_start_partition(
                    refresh_and_read_table(hits.sparkSession, table),
                    watermark,
                    run_time,
                )
                lookup_changed = False
            if since is None or (latest_partitions[run] or date.min) >= since:
                in_range_df = agents_by_run.filter(
                    (col("run") == run) & _is_in_scan_range(day(since))
                )
                lookup_changed = (
                    append_absent(in_range_df.select(AGENT, LAST_SEEN), parser, table)
                    > 0
                )
        start_partitions.append(since)
    run_at = array(*map(instant, run_times))[col("run")]
    return agents_by_run.filter(
        _is_in_scan_range(array(*map(day, start_partitions))[col("run")])
    ).select(AGENT, run_at.alias("run_at"))


def _is_in_scan_range(since: Column) -> Column:
    return since.isNull() | (col("partition_date") >= since)


def _count_runs_before(run_times: Sequence[datetime], low: int, high: int) -> Column:
    """Count the runs started at or before a hit's `received_at`, using a binary search unrolled into an expression."""
    if low == high:
        return lit(low)
    middle = (low + high) // 2
    is_before_run = col("received_at") < instant(run_times[middle])
    return when(is_before_run, _count_runs_before(run_times, low, middle)).otherwise(
        _count_runs_before(run_times, middle + 1, high)
    )
