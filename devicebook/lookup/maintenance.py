"""Maintenance operations for the stale, duplicate and missing rows that an append-only refresh doesn't fix.

Each function is idempotent and returns the number of rows written. Rewrites are committed
in a single final step, so a failed rewrite leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest

from devicebook.functions.clock import instant
from devicebook.lookup.entries import entries
from devicebook.lookup.reviews import get_latest_labels
from devicebook.lookup.worklist import (
    Source,
    find_missing_agents,
    last_seen,
    sightings,
    filter_usable_agents,
    watermark,
)
from devicebook.operators.joins import Dimension
from devicebook.parsing.records import Parser, to_lookup_rows
from devicebook.schema import AGENT, ATTRIBUTES, LAST_SEEN
from devicebook.sources.tables import refresh_and_read_table
from devicebook.sources.writing import WriteMode, write_table


def upsert_last_seen(
    spark: SparkSession, table: str, sources: Sequence[Source], parser: Parser
) -> int:
    """Advance the last-seen timestamps of existing agents and insert missing agents."""
    lookup = refresh_and_read_table(spark, table)
    last_seen_dim = Dimension.stored(
        filter_usable_agents(last_seen(sources)), AGENT, "last_seen"
    )
    timestamp_dim = last_seen_dim.narrowed(
        last_seen_dim.rows.select(AGENT, col(LAST_SEEN).alias("seen_at"))
    )
    updated = (
        timestamp_dim.join(lookup)
        .withColumn(LAST_SEEN, greatest(LAST_SEEN, "seen_at"))
        .drop("seen_at")
    )
    inserted = to_lookup_rows(
        parser.parse(find_missing_agents(last_seen_dim.rows, lookup))
    )
    return write_table(updated.unionByName(inserted), table, WriteMode.TRUNCATE)


def compact(spark: SparkSession, table: str) -> int:
    """Deduplicate the table to one entry per agent, and drop rows with a null or blank key."""
    return write_table(
        entries(filter_usable_agents(refresh_and_read_table(spark, table))),
        table,
        WriteMode.TRUNCATE,
    )


def backfill(
    spark: SparkSession, table: str, sources: Sequence[Source], parser: Parser
) -> int:
    """Append the missing agents that incremental refreshes skip because all their rows precede the watermark."""
    lookup = refresh_and_read_table(spark, table)
    covered_agents = lookup.select(AGENT)
    if since := watermark(lookup):
        covered_agents = covered_agents.union(sightings(sources, since).select(AGENT))
    missing_agents = find_missing_agents(
        filter_usable_agents(sightings(sources)), covered_agents
    )
    return write_table(
        to_lookup_rows(parser.parse(missing_agents)), table, WriteMode.APPEND
    )


def reparse(spark: SparkSession, table: str, parser: Parser) -> int:
    """Reparse every stored agent, keeping one row per agent with its latest last-seen timestamp."""
    lookup = filter_usable_agents(refresh_and_read_table(spark, table))
    agg_exprs = [
        F.max(name).alias(name)
        for name in lookup.columns
        if name not in (AGENT, *ATTRIBUTES)
    ]
    return write_table(
        to_lookup_rows(parser.parse(lookup.groupBy(AGENT).agg(*agg_exprs))),
        table,
        WriteMode.TRUNCATE,
    )


def apply_reviews(spark: SparkSession, table: str, reviews: DataFrame) -> int:
    """Overwrite `is_bot` and `device_category` with the latest manual label, where one exists."""
    label_columns = ["bot_label", "category_label"]
    latest_labels_dim = Dimension.measured(
        get_latest_labels(reviews), AGENT, bound=reviews.select(AGENT, *label_columns)
    )
    corrections = {
        "is_bot": coalesce("bot_label", "is_bot"),
        "device_category": coalesce("category_label", "device_category"),
    }
    corrected = (
        latest_labels_dim.join(refresh_and_read_table(spark, table))
        .withColumns(corrections)
        .drop(*label_columns)
    )
    return write_table(corrected, table, WriteMode.TRUNCATE)


def expire(
    spark: SparkSession, table: str, sources: Sequence[Source], cut_off: datetime
) -> int:
    """Keep only agents seen at or after `cut_off`, according to the lookup or any source.

    The sources must be checked too, because a refresh doesn't update an agent's last-seen timestamp after insertion.
    """
    lookup = refresh_and_read_table(spark, table)
    activity = lookup.select(AGENT, LAST_SEEN).union(
        sightings(sources).select(AGENT, LAST_SEEN)
    )
    recent_activity = activity.filter(col(LAST_SEEN) >= instant(cut_off))
    active_agents_dim = Dimension.stored(
        recent_activity.select(AGENT).distinct(), AGENT, "live_agents"
    )
    return write_table(
        active_agents_dim.join(lookup, "left_semi"), table, WriteMode.TRUNCATE
    )
