"""Visitor journey analysis by device: sessions, funnels, attribution, browser upgrades and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from devicebook.analysis.hits import deduplicate_deliveries
from devicebook.functions.aggregates import top_by_weight
from devicebook.functions.attributes import filled
from devicebook.functions.clock import tumbling_window_start
from devicebook.functions.text import has_text
from devicebook.lookup.entries import build_entry_dimension, with_device_attributes
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators import timeline
from devicebook.operators.graph import find_chain_ends
from devicebook.operators.joins import Dimension, split_by_hot_keys
from devicebook.operators.keys import with_hashed_keys
from devicebook.schema import AGENT
from devicebook.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
FUNNEL_WINDOW = timedelta(days=7)
ATTRIBUTION_WINDOW = timedelta(hours=24)

# Funnel steps after a product view, mapping each output column to the action that completes the step.
FUNNEL_STEPS = {
    "carted": "cart_added",
    "checked_out": "checkout_started",
    "ordered": "order_completed",
}


def sessionize(
    hits: DataFrame, lookup: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session with the device of its first hit. Hits are pre-aggregated, never windowed directly."""
    hits, lookup = with_hashed_keys(AGENT, hits, lookup)
    spans = (
        deduplicate_deliveries(hits, "visitor_id", "event_ts", AGENT)
        .filter("visitor_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy(
            "visitor_id", tumbling_window_start("event_ts", gap).alias("slice"), AGENT
        )
        .agg(
            F.min(struct("event_ts", "hit_id")).alias("opening"),
            F.max("event_ts").alias("last_time"),
            count("*").alias("hits"),
        )
    )
    spans = materialize(spans, "spans").withColumn(
        "first_time", col("opening.event_ts")
    )
    # Partitioning by visitor takes one shuffle. The skew-safe path takes five, so use it only for hot keys.
    unskewed_spans, skewed_spans = split_by_hot_keys(spans, "visitor_id")
    sessionized_unskewed = timeline.with_session_start_unskewed(
        unskewed_spans, "visitor_id", gap
    )
    sessionized_skewed = timeline.with_session_start(skewed_spans, "visitor_id", gap)
    sessions = _aggregate_sessions(sessionized_unskewed).unionByName(
        _aggregate_sessions(sessionized_skewed)
    )
    enriched = with_device_attributes(
        sessions, lookup, "device_category", "device_browser", "is_bot", keys_like=spans
    )
    return enriched.drop(AGENT, "is_known")


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return spans.groupBy("visitor_id", "session_start").agg(
        F.max("last_time").alias("session_end"),
        F.sum("hits").alias("hits"),
        count_distinct(AGENT).alias("agents"),
        min_by(AGENT, "opening").alias(AGENT),
    )


def compute_funnel(
    actions: DataFrame, lookup: DataFrame, window: timedelta = FUNNEL_WINDOW
) -> DataFrame:
    """Count visitors reaching each funnel step from product view to order, by their first view's device category."""
    actions = actions.filter("visitor_id IS NOT NULL AND occurred_at IS NOT NULL")
    first_view = F.min(
        struct("occurred_at", "action_id", "received_at", "context.agent")
    )
    entrants = (
        actions.filter("action_name = 'product_viewed'")
        .groupBy("visitor_id")
        .agg(first_view.occurred_at.alias("reached_at"), first_view.agent.alias(AGENT))
    )
    entrants = with_device_attributes(
        entrants,
        lookup,
        "device_category",
        keys_like=actions.selectExpr(f"context.agent {AGENT}"),
    )
    group_columns = ["visitor_id", "device_category", "deadline"]
    entrants = entrants.withColumn("deadline", col("reached_at") + lit(window)).select(
        *group_columns, "reached_at"
    )
    eligible_visitors = Dimension.stored(entrants, "visitor_id", "entrants")

    completed_steps = eligible_visitors.rows.select(
        "device_category", lit("viewed").alias("step")
    )
    for step, action in FUNNEL_STEPS.items():
        step_actions = actions.filter(col("action_name") == action).select(
            "visitor_id", "occurred_at"
        )
        converted_visitors = (
            eligible_visitors.join(step_actions, "inner")
            .filter("occurred_at BETWEEN reached_at AND deadline")
            .groupBy(*group_columns)
            .agg(F.min("occurred_at").alias("reached_at"))
        )
        eligible_visitors = eligible_visitors.narrowed(converted_visitors)
        completed_steps = completed_steps.union(
            converted_visitors.select("device_category", lit(step))
        )
    step_counts = [
        count_if(col("step") == step).alias(step) for step in ("viewed", *FUNNEL_STEPS)
    ]
    return (
        completed_steps.groupBy("device_category")
        .agg(*step_counts)
        .withColumn("conversion", expr("ordered / viewed"))
    )


def attribute_orders_to_devices(
    actions: DataFrame,
    hits: DataFrame,
    lookup: DataFrame,
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Attribute each order to a device by its agent, falling back to the visitor's latest prior hit within `window`."""
    order_columns = [
        "action_name",
        "visitor_id",
        "occurred_at",
        "context.agent",
        "revenue",
    ]
    orders = deduplicate_deliveries(
        actions, *order_columns, message_id="action_id"
    ).filter("action_name = 'order_completed'")
    orders = materialize(orders.drop("action_name", "received_at"), "orders")

    use_fallback = (
        ~has_text("agent") & isnotnull("visitor_id") & isnotnull("occurred_at")
    )
    fallback_orders = orders.filter(use_fallback)
    buyers = Dimension.measured(
        fallback_orders.select("visitor_id").distinct(),
        "visitor_id",
        bound=fallback_orders,
    )
    page_hits = filter_usable_agents(hits).selectExpr(
        "visitor_id", "event_ts AS occurred_at", "hit_id", "received_at", AGENT
    )
    page_hits = buyers.join_scanned(page_hits.dropna(), "left_semi")
    joined_orders = timeline.as_of_join(
        fallback_orders,
        page_hits,
        "visitor_id",
        "occurred_at",
        ["hit_id", "received_at", AGENT],
    )

    is_in_window = col("latest.occurred_at") >= col("occurred_at") - lit(window)
    attributed = joined_orders.unionByName(
        orders.filter(~use_fallback), allowMissingColumns=True
    ).select(
        "action_id",
        when(has_text("agent"), "order")
        .when(is_in_window, "page_hit")
        .otherwise("none")
        .alias("origin"),
        when(has_text("agent"), col("agent"))
        .when(is_in_window, col(f"latest.{AGENT}"))
        .alias(AGENT),
        "revenue",
    )
    candidate_agents = orders.selectExpr(f"agent AS {AGENT}").union(hits.select(AGENT))
    enriched = with_device_attributes(
        attributed, lookup, "device_category", "device_os", keys_like=candidate_agents
    )
    return enriched.select(
        "action_id", "origin", "device_category", "device_os", "revenue"
    )


def count_browser_transitions(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count transitions from one browser version to another between a visitor's consecutive hits."""
    release = struct(filled("device_browser"), filled("device_browser_version")).alias(
        "release"
    )
    enriched = build_entry_dimension(lookup, release).join_scanned(
        hits.select("hit_id", "received_at", "visitor_id", AGENT)
    )
    matched_hits = deduplicate_deliveries(enriched, "visitor_id", "release").filter(
        "visitor_id IS NOT NULL AND release IS NOT NULL"
    )
    return (
        timeline.changes(matched_hits, "visitor_id", "received_at", "hit_id", "release")
        .filter(isnotnull("previous"))
        .groupBy(
            col("previous.device_browser").alias("from_browser"),
            col("previous.device_browser_version").alias("from_version"),
            col("release.device_browser").alias("to_browser"),
            col("release.device_browser_version").alias("to_version"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("visitor_id").alias("visitors"),
            F.min("received_at").alias("first_change"),
        )
    )


def find_upgrade_chains(hits: DataFrame) -> DataFrame:
    """Return each agent with the newer agent its visitors most often switched to and the final agent in that chain."""
    deduplicated_hits = filter_usable_agents(
        deduplicate_deliveries(hits, "visitor_id", AGENT)
    )
    # An agent's earliest hit is always a change to that agent, so the changes also give its first-seen time.
    agent_changes = (
        timeline.changes(
            deduplicated_hits, "visitor_id", "received_at", "hit_id", AGENT
        )
        .groupBy(
            when(isnotnull("visitor_id"), col("previous")).alias("previous"), AGENT
        )
        .agg(count("*").alias("moves"), F.min("received_at").alias("debut"))
    )
    agent_changes = materialize(agent_changes, "arrivals")
    first_seen = Dimension.stored(
        agent_changes.groupBy(AGENT).agg(F.min("debut").alias("debut")), AGENT, "debuts"
    )
    transitions = agent_changes.selectExpr(
        "previous AS node", f"{AGENT} AS next", "moves"
    ).dropna()
    dated_transitions = transitions
    for endpoint in ("node", "next"):
        dated_transitions = first_seen.renamed(
            user_agent=endpoint, debut=f"{endpoint}_debut"
        ).join(dated_transitions, "inner", keys_like=transitions)
    # Edges point only to strictly newer agents, so the graph is acyclic.
    edges = (
        dated_transitions.filter("next_debut > node_debut")
        .groupBy("node")
        .agg(top_by_weight("next", "moves").alias("next"))
    )
    chains = find_chain_ends(edges).withColumnRenamed("node", AGENT)
    return first_seen.rows.join(chains, AGENT, "left").selectExpr(
        AGENT,
        "next AS next_agent",
        f"coalesce(end, {AGENT}) AS final_agent",
        "coalesce(steps, 0) AS steps",
    )


def retention(hits: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and device category of a visitor's first non-bot hit."""
    enriched = with_device_attributes(
        hits.select("hit_id", "received_at", "visitor_id", AGENT),
        lookup,
        "device_category",
        "is_bot",
    )
    human_hits = deduplicate_deliveries(
        enriched, "visitor_id", "device_category", "is_bot"
    )
    human_hits = human_hits.filter("NOT is_bot AND visitor_id IS NOT NULL")
    week = trunc(col("received_at").cast("date"), "week").alias("week")
    # Pre-aggregate to one row per visitor and week to keep the window partitions small.
    first_hit = F.min(struct("received_at", "hit_id", "device_category"))
    visitor_weeks = human_hits.groupBy("visitor_id", week).agg(first_hit.alias("hit"))
    cohort_key = F.min(struct("week", "hit.device_category")).over(
        Window.partitionBy("visitor_id")
    )
    weekly_counts = (
        visitor_weeks.withColumn("first", cohort_key).groupBy("first", "week").count()
    )

    weeks_later = (datediff("week", "first.week") / 7).cast("int")
    cohorts = weekly_counts.groupBy("first").agg(
        map_from_entries(collect_list(struct(weeks_later, "count"))).alias("active"),
        F.max("week").alias("week"),
    )
    cohorts = cohorts.withColumn("week", F.max("week").over(Window.partitionBy()))
    cohort_size = col("active")[0]
    active_visitors = coalesce(try_element_at("active", "weeks_later"), lit(0))
    return cohorts.withColumn(
        "weeks_later", explode(sequence(lit(0), weeks_later))
    ).select(
        col("first.week").alias("cohort_week"),
        "first.device_category",
        "weeks_later",
        cohort_size.alias("cohort_visitors"),
        active_visitors.alias("active_visitors"),
        (active_visitors / cohort_size).alias("retention"),
    )
