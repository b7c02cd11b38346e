"""Monitor the lookup table's data quality, coverage and growth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from devicebook.functions.aggregates import total
from devicebook.functions.attributes import flag
from devicebook.functions.clock import day
from devicebook.functions.text import has_text
from devicebook.lookup.entries import entries
from devicebook.lookup.worklist import filter_usable_agents, watermark, with_is_known
from devicebook.schema import AGENT, ATTRIBUTES, CATEGORIES, FLAGS, LAST_SEEN, UNKNOWN

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 28)


def measure_watermark_scan(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row with the watermark and the number of source rows and partitions on or after it."""
    watermark_date, lookup_rows = lookup.agg(
        F.max(LAST_SEEN).cast("date"), F.count("*")
    ).collect()[0]
    in_scope = col("partition_date") >= day(watermark_date)
    partition_counts = hits.groupBy("partition_date").count()
    return partition_counts.agg(
        day(watermark_date).alias("watermark_date"),
        lit(lookup_rows).cast("long").alias("lookup_rows"),
        total("count").alias("source_rows"),
        total("count", in_scope).alias("rows_in_scope"),
        count_if(in_scope).alias("partitions_in_scope"),
        total("count", isnull("partition_date")).alias("rows_without_partition"),
        datediff(F.max("partition_date"), day(watermark_date)).alias("days_behind"),
    )


def audit_lookup_quality(lookup: DataFrame) -> DataFrame:
    """Check the lookup writer's invariants and return one row per check with its number of failing rows."""
    category = col("device_category")
    has_missing_attribute = reduce(
        or_, (isnull(name) if name in FLAGS else ~has_text(name) for name in ATTRIBUTES)
    )
    row_checks = {
        "missing_key": ~has_text(AGENT),
        "missing_attribute": has_missing_attribute,
        "bad_category": category.isNull() | ~category.isin(*CATEGORIES),
        "bot_mismatch": category == when(flag("is_bot"), UNKNOWN).otherwise("Bot"),
        "missing_last_seen": isnull(LAST_SEEN),
    }
    attributes = struct(*ATTRIBUTES)
    key_stats = lookup.groupBy(AGENT).agg(
        F.count("*").alias("rows"),
        (F.min(attributes) != F.max(attributes)).alias("varies"),
        *[count_if(is_invalid).alias(name) for name, is_invalid in row_checks.items()],
    )
    failure_counts = {
        "repeated_key": total("rows", isnotnull(AGENT) & (col("rows") > 1)),
        "conflicting_key": total("rows", isnotnull(AGENT) & col("varies")),
        **{name: total(name) for name in row_checks},
    }
    return (
        key_stats.agg(
            total("rows").alias("checked_rows"),
            *[count.alias(name) for name, count in failure_counts.items()],
        )
        .unpivot("checked_rows", list(failure_counts), "check_name", "failing_rows")
        .selectExpr(
            "check_name", "failing_rows", "checked_rows", "failing_rows = 0 AS passed"
        )
    )


def evaluate_lookbacks(
    hits: DataFrame, lookup: DataFrame, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows scanned and unknown agents found for each lookback from the watermark, in a single pass."""
    watermark_date = watermark(lookup)
    start_dates = {
        days: day(watermark_date and watermark_date - timedelta(days=days))
        for days in lookbacks
    }
    row_counts = [
        count_if(col("partition_date") >= start).alias(f"rows_{days}")
        for days, start in start_dates.items()
    ]
    agents = with_is_known(hits.groupBy(AGENT).agg(*row_counts), lookup)
    agents = agents.withColumn("absent", has_text(AGENT) & ~col("is_known"))
    lookback_stats = [
        struct(
            lit(days).alias("lookback_days"),
            start.alias("from_date"),
            total(f"rows_{days}").alias("rows_scanned"),
            expr(f"count_if(absent AND rows_{days} > 0) AS agents_found"),
            expr(f"count_if(absent AND rows_{days} = 0) AS agents_missed"),
        )
        for days, start in start_dates.items()
    ]
    return agents.agg(array(*lookback_stats).alias("lines")).select(inline("lines"))


def find_future_dated_agents(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find agents that the next refresh would insert with a last-seen date after the latest `received_at` date.

    Any of them would push the watermark `days_ahead` into the future, and refreshes would find nothing until then.
    The collector sets `received_at`, so unlike the partition date it is unaffected by client clock skew.
    """
    watermark_date = watermark(lookup)
    hits_in_scope = (
        hits
        if watermark_date is None
        else hits.filter(col("partition_date") >= day(watermark_date))
    )
    last_received_date = day(
        hits.agg(F.max("received_at").cast("date")).collect()[0][0]
    )
    future_dated_agents = (
        filter_usable_agents(hits_in_scope)
        .filter(col("event_ts").cast("date") > last_received_date)
        .groupBy(AGENT)
        .agg(F.max("event_ts").alias(LAST_SEEN), F.count("*").alias("rows_ahead"))
        .withColumn("days_ahead", datediff(LAST_SEEN, last_received_date))
    )
    return (
        with_is_known(future_dated_agents, lookup)
        .filter("NOT is_known")
        .drop("is_known")
    )


def summarize_lookup_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize a lookup rebuild in one row: size, usable agents added and removed, bot rows and latest last-seen."""
    old_agents = filter_usable_agents(before).select(AGENT, lit(True).alias("is_old"))
    agents = old_agents.unionByName(
        after.select(AGENT, "is_bot", LAST_SEEN), allowMissingColumns=True
    ).groupBy(AGENT)
    agents = agents.agg(
        F.count("is_old").alias("old_rows"),
        count_if(isnull("is_old")).alias("new_rows"),
        count_if("is_bot").alias("bot_rows"),
        F.max(LAST_SEEN).alias(LAST_SEEN),
    )
    return agents.agg(
        total("new_rows").alias("rows_after"),
        count_if(col("old_rows") == 0).alias("agents_added"),
        count_if(col("new_rows") == 0).alias("agents_removed"),
        total("bot_rows").alias("bot_rows"),
        F.max(LAST_SEEN).alias("newest_seen"),
    )


def compute_daily_coverage(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute lookup coverage per source partition, counting rows with no agent, a known agent or an unknown agent."""
    agents = with_is_known(hits.groupBy("partition_date", AGENT).count(), lookup)
    has_agent = has_text(AGENT)
    is_unknown = has_agent & ~col("is_known")
    daily_counts = agents.groupBy("partition_date").agg(
        total("count").alias("hit_rows"),
        total("count", ~has_agent).alias("no_agent_rows"),
        total("count", has_agent & col("is_known")).alias("known_rows"),
        total("count", is_unknown).alias("unknown_rows"),
        count_if(is_unknown).alias("unknown_agents"),
    )
    return daily_counts.withColumn(
        "coverage", expr("try_divide(known_rows, known_rows + unknown_rows)")
    )


def compute_daily_agent_counts(hits: DataFrame) -> DataFrame:
    """Count active, new and single-day agents per `received_at` date, with a running total of distinct agents."""
    # Both windows hold at most one row per calendar day in each partition.
    agent_window = Window.partitionBy(AGENT)
    return (
        filter_usable_agents(hits)
        .select(AGENT, col("received_at").cast("date").alias("day"))
        .distinct()
        .select(
            "day",
            F.min("day").over(agent_window).alias("first_day"),
            F.count("*").over(agent_window).alias("days"),
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("active_agents"),
            count_if(col("day") == col("first_day")).alias("new_agents"),
            count_if(col("days") == 1).alias("one_day_agents"),
        )
        .withColumn("total_agents", F.sum("new_agents").over(Window.orderBy("day")))
    )


def sample_for_review(
    lookup: DataFrame, reviews: DataFrame, per_category: int = 100, seed: int = 0
) -> DataFrame:
    """Sample unreviewed agents uniformly within each device category. Hash ordering makes the sample deterministic."""
    unreviewed = with_is_known(entries(filter_usable_agents(lookup)), reviews).filter(
        "NOT is_known"
    )
    population = unreviewed.fillna(UNKNOWN, ["device_category"])
    stratum_sizes = population.groupBy("device_category").agg(
        F.count("*").alias("stratum_agents")
    )
    # Spark also applies the rank limit map-side, so a whole category is never shuffled to one partition.
    sample_window = Window.partitionBy("device_category").orderBy(
        xxhash64(AGENT, lit(seed)), AGENT
    )
    sampled = population.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_category
    )
    return sampled.join(stratum_sizes, "device_category").select(
        AGENT, "device_category", "stratum_agents"
    )
