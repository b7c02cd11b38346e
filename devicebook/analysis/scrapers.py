"""Heuristics for detecting undeclared bot traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from devicebook.analysis.hits import deduplicate_deliveries
from devicebook.functions.aggregates import top_by_weight
from devicebook.functions.clock import HOUR, tumbling_window_start
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators import timeline
from devicebook.operators.joins import Dimension
from devicebook.schema import AGENT

BURST_WINDOW = timedelta(seconds=60)


def detect_bursts(
    hits: DataFrame,
    lookup: DataFrame,
    min_hits: int = 30,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Find (visitor, agent) pairs with at least `min_hits` hits in a sliding window, excluding known bots."""
    df = _find_burst_candidates(hits, min_hits, window).join(
        hits.select("hit_id", "received_at", "visitor_id", AGENT)
    )
    # Deduplication needs non-candidate rows to find each hit's first delivery, but doesn't need their agent.
    df = df.withColumn(AGENT, when(col("is_hasty"), col(AGENT)))
    keys = ["visitor_id", AGENT]
    peaks = (
        timeline.with_sliding_window_counts(
            deduplicate_deliveries(df, *keys).dropna(), keys, "received_at", window
        )
        .groupBy(*keys)
        .agg(
            F.max("span_events").alias("peak_hits"),
            top_by_weight("received_at", "span_events").alias("peak_start"),
            F.sum("events").alias("hits"),
        )
        .filter(col("peak_hits") >= min_hits)
    )
    bots = lookup.filter("is_bot").select(AGENT, "is_bot")
    bot_dim = Dimension.measured(bots.distinct(), AGENT, bound=bots)
    return (
        bot_dim.join(peaks, keys_like=hits)
        .filter("is_bot IS NULL")
        .select(*peaks.columns)
    )


def _find_burst_candidates(
    hits: DataFrame, min_hits: int, window: timedelta
) -> Dimension:
    """Prefilter to the visitors that could have a burst.

    A window overlaps at most two time buckets, so one of them must contain at least half of the burst's hits.
    """
    buckets = (
        hits.filter(isnotnull("visitor_id"))
        .groupBy("visitor_id", tumbling_window_start("received_at", 10 * window))
        .count()
    )
    candidates = buckets.filter(2 * col("count") >= min_hits).selectExpr(
        "visitor_id", "true AS is_hasty"
    )
    return Dimension.stored(candidates.distinct(), "visitor_id", "hasty_visitors")


def detect_agent_rotation(hits: DataFrame, min_agents: int = 10) -> DataFrame:
    """Find IPs that use at least `min_agents` agents in a clock hour, and count the agents exclusive to each IP."""
    df = (
        filter_usable_agents(hits)
        .filter(isnotnull("ip_address"))
        .withColumn("hour_start", tumbling_window_start("received_at", HOUR))
    )
    keys = ["ip_address", "hour_start"]
    exclusive_agents = (
        df.select(AGENT, "ip_address")
        .distinct()
        .groupBy(AGENT)
        .agg(F.min("ip_address").alias("ip_address"), (count("*") == 1).alias("is_own"))
        .filter("is_own")
    )
    # Including the IP address in the join key avoids skew from common agents.
    agent_counts = (
        df.groupBy(*keys, AGENT)
        .count()
        .join(exclusive_agents, ["ip_address", AGENT], "left")
    )
    visitors = df.select(*keys, "visitor_id").distinct()
    return (
        agent_counts.unionByName(visitors, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count(AGENT).alias("agents"),
            F.sum("count").alias("hit_rows"),
            count("visitor_id").alias("visitors"),
            count("is_own").alias("own_agents"),
        )
        .filter(col("agents") >= min_agents)
    )
