"""Row-level jobs that load the source table and enrich hits and e-commerce actions with device attributes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from devicebook.analysis.hits import is_within_retry_window
from devicebook.functions.attributes import filled
from devicebook.functions.clock import is_in_dates
from devicebook.functions.text import has_text
from devicebook.lookup.entries import (
    entries,
    build_entry_dimension,
    fill_missing_attributes,
    with_device_attributes,
)
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators.joins import Dimension
from devicebook.parsing.rules import RuleSet
from devicebook.schema import AGENT, ATTRIBUTES, UNKNOWN
from devicebook.session import run_concurrently
from devicebook.sources.scratch import materialize
from devicebook.sources.tables import (
    create_table,
    refresh_and_read_table,
    ensure_partitioned_table,
)
from devicebook.sources.writing import WriteMode, replace_partitions, write_table

MAX_CLOCK_SKEW_AHEAD = timedelta(hours=1)
MAX_CLOCK_SKEW_BEHIND = timedelta(days=30)


@dataclass(frozen=True)
class HitLoadResult:
    """Number of rows written to the source table and to the quarantine table."""

    rows_loaded: int
    rows_quarantined: int


def with_validation_status(raw_hits: DataFrame, existing_hits: DataFrame) -> DataFrame:
    """Add a `status` column to hits read directly from Parquet: 'ok', or the first check the row fails.

    Each hit has one canonical row, and its duplicates are marked 'repeat'. If the hit is in `existing_hits`, the stored
    delivery is canonical and is excluded from the result; otherwise the earliest is. Exact duplicates are distinguished
    by file path and row index. Only IDs are aggregated and no window is used, so heavily duplicated hits are safe.
    """
    indexed_hits = raw_hits.withColumn(
        "place", expr("xxhash64(_metadata.file_path) ^ _metadata.row_index")
    )
    existing_keys = existing_hits.select(
        "hit_id", col("received_at").alias("stored_at")
    )
    delivery_keys = indexed_hits.select("hit_id", "received_at", "place").unionByName(
        existing_keys, allowMissingColumns=True
    )
    hit_stats = delivery_keys.groupBy("hit_id").agg(
        min_by("place", "received_at").alias("kept"),
        F.min("stored_at").alias("stored_at"),
        count("*").alias("rows"),
    )
    duplicate_keys = Dimension.stored(
        hit_stats.filter("rows > 1 AND kept IS NOT NULL").drop("rows"),
        "hit_id",
        "repeated_hits",
    )
    is_stored = equal_null("place", "kept") & equal_null("received_at", "stored_at")
    clock_skew = col("event_ts") - col("received_at")
    status = (
        when((col("place") != col("kept")) | isnotnull("stored_at"), "repeat")
        .when(~has_text(AGENT), "no_agent")
        .when(isnull("event_ts") | isnull("partition_date"), "no_time")
        .when(clock_skew > lit(MAX_CLOCK_SKEW_AHEAD), "clock_ahead")
        .when(clock_skew < lit(-MAX_CLOCK_SKEW_BEHIND), "clock_behind")
        .otherwise("ok")
    )
    return (
        duplicate_keys.join_scanned(indexed_hits)
        .filter(~is_stored)
        .select(*raw_hits.columns, status.alias("status"))
    )


def load_hits(
    raw_hits: DataFrame,
    table: str,
    quarantine_table: str,
    retry_window: timedelta | None = None,
) -> HitLoadResult:
    """Append valid hits to the date-partitioned source table and all other rows to the quarantine table.

    Previously loaded deliveries are skipped, so batches may overlap and a failed load can be rerun.
    A retry of a previously loaded hit is marked 'repeat'. If clients retry for a bounded time, set
    `retry_window` to avoid deduplicating against the full history.
    """
    spark = raw_hits.sparkSession
    delivery_key = struct("hit_id", "received_at").alias("delivery")
    ensure_partitioned_table(spark, table, raw_hits.schema, ["partition_date"])
    create_table(spark, quarantine_table, raw_hits.withColumn("status", lit("")).schema)
    is_recent = is_within_retry_window(raw_hits, retry_window)
    is_duplicate = col("status") == "repeat"
    loaded, quarantined = (
        refresh_and_read_table(spark, name).filter(is_recent)
        for name in (table, quarantine_table)
    )
    existing_hits = loaded.unionByName(quarantined.filter(~is_duplicate).drop("status"))
    checked_hits = materialize(
        with_validation_status(raw_hits, existing_hits), "checked_hits"
    )

    known_duplicates = Dimension.stored(
        quarantined.filter(is_duplicate).select(delivery_key).distinct(),
        "delivery",
        "repeats",
    )
    new_duplicates = known_duplicates.join_scanned(
        checked_hits.filter(is_duplicate).select("*", delivery_key), "left_anti"
    ).drop("delivery")
    invalid_hits = checked_hits.filter("status NOT IN ('ok', 'repeat')").unionByName(
        new_duplicates
    )
    valid_hits = checked_hits.filter("status = 'ok'").drop("status")
    writes = [
        partial(
            write_table,
            valid_hits,
            table,
            WriteMode.APPEND,
            partition_by=["partition_date"],
        ),
        partial(write_table, invalid_hits, quarantine_table, WriteMode.APPEND),
    ]
    return HitLoadResult(*run_concurrently(spark, writes))


def summarize_load(loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count rows and distinct agents per partition and status across the two tables written by `load_hits`."""
    all_hits = loaded.withColumn("status", lit("ok")).unionByName(quarantined)
    return all_hits.groupBy("partition_date", "status").agg(
        count("*").alias("hit_rows"), count_distinct(AGENT).alias("agents")
    )


def write_enriched_hits(hits: DataFrame, lookup: DataFrame, table: str) -> int:
    """Overwrite a date-partitioned table with the hits, replacing the agent with its nine device attributes.

    Only agents missing from the lookup are retained, as `missed_agent`, so their rows can be backfilled later.
    """
    enriched = with_device_attributes(hits, lookup, *ATTRIBUTES)
    enriched = enriched.withColumn(
        "missed_agent", when(~col("is_known"), col(AGENT))
    ).drop(AGENT)
    return write_table(
        enriched, table, WriteMode.TRUNCATE, partition_by=["partition_date"]
    )


def repair_enriched_hits(lookup: DataFrame, table: str) -> int:
    """Backfill device attributes for agents since added to the lookup. Return the number of partitions rewritten.

    Only affected partitions are rewritten. If the backfill fails, each one is either fully replaced or unchanged.
    """
    hits = refresh_and_read_table(lookup.sparkSession, table).withColumn(
        AGENT, col("missed_agent")
    )
    unmatched_agents = materialize(
        hits.filter("NOT is_known").select(AGENT, "partition_date").distinct(),
        "waiting",
    )
    lookup_matches = Dimension.keys_of(unmatched_agents, AGENT).join_scanned(
        lookup, "left_semi"
    )
    new_entries = build_entry_dimension(lookup_matches, *ATTRIBUTES, reused=True)
    affected_dates = [
        row[0]
        for row in new_entries.matching(unmatched_agents)
        .select("partition_date")
        .distinct()
        .collect()
    ]
    if affected_dates:
        affected_hits = hits.filter(is_in_dates("partition_date", affected_dates))
        backfilled = fill_missing_attributes(
            new_entries.join_scanned(
                affected_hits.filter("NOT is_known").drop("is_known", *ATTRIBUTES)
            )
        )
        replace_partitions(
            backfilled.unionByName(affected_hits.filter("is_known")).drop(AGENT), table
        )
    return len(affected_dates)


def action_devices(actions: DataFrame, lookup: DataFrame, rules: RuleSet) -> DataFrame:
    """Resolve each action's device and `origin` from the lookup, falling back to the rules ('none' if no agent)."""
    action_agents = actions.select(
        "action_id", "received_at", col("context.agent").alias(AGENT)
    )
    parsed_attributes = {
        "device_browser": rules.name("browser"),
        "device_os": rules.name("os"),
        "device_category": rules.category(),
    }
    known_agents = entries(lookup).withColumn("is_known", lit(True))
    agents = (
        filter_usable_agents(action_agents)
        .select(AGENT)
        .distinct()
        .join(known_agents, AGENT, "left")
    )
    is_known = col("is_known")
    devices = agents.select(
        AGENT,
        when(is_known, "lookup").otherwise("parsed").alias("origin"),
        *[
            when(is_known, filled(name)).otherwise(value).alias(name)
            for name, value in parsed_attributes.items()
        ],
    )
    enriched = Dimension.stored(devices, AGENT, "action_devices").join_scanned(
        action_agents
    )
    return enriched.drop(AGENT).fillna(
        {"origin": "none", **dict.fromkeys(parsed_attributes, UNKNOWN)}
    )
