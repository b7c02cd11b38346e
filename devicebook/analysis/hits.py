"""Deduplication and aggregation of raw events, shared by several reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from devicebook.functions.clock import instant
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.parsing.rules import RuleSet
from devicebook.schema import AGENT


def deduplicate_deliveries(
    deliveries: DataFrame, *columns: str, message_id: str = "hit_id"
) -> DataFrame:
    """Return the ID, `received_at` and `columns` of each message's earliest row, dropping retries and duplicates."""
    first_delivery = min_by(struct("received_at", *columns), "received_at")
    return (
        deliveries.groupBy(message_id)
        .agg(first_delivery.alias("first"))
        .select(message_id, "first.*")
    )


def is_within_retry_window(
    deliveries: DataFrame, retry_window: timedelta | None
) -> Column:
    """Build a predicate for stored rows recent enough to reappear in `deliveries`. Filtering on it skips older files.

    `retry_window` is the maximum time a client keeps retrying. If it is None, every stored row matches.
    """
    min_received_at = (
        None
        if retry_window is None
        else deliveries.agg(F.min("received_at")).first()[0]
    )
    return (
        col("received_at") >= instant(min_received_at - retry_window)
        if min_received_at
        else lit(True)
    )


def aggregate_agent_traffic(hits: DataFrame, *aggregations: Column) -> DataFrame:
    """Return each usable agent with its row count as `hit_rows`, plus any additional aggregations."""
    return (
        filter_usable_agents(hits)
        .groupBy(AGENT)
        .agg(count("*").alias("hit_rows"), *aggregations)
    )


def unrecognised(traffic: DataFrame, rules: RuleSet) -> DataFrame:
    """Filter the output of `aggregate_agent_traffic` to agents that match no browser rule."""
    # `hit_rows` is never 0. Referencing it prevents predicate pushdown below the aggregation,
    # where the regexes would run once per hit instead of once per agent.
    return traffic.filter((col("hit_rows") == 0) | ~rules.matches("browser"))
