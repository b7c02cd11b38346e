"""Maintenance jobs that run on a copy of the stored lookup."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from devicebook.lookup import maintenance
from devicebook.lookup.label_history import write_label_history
from devicebook.plans import shop
from devicebook.schema import AGENT
from devicebook.sources.datasets import read_table, read_tables
from devicebook.sources.tables import (
    refresh_and_read_table,
    list_data_files,
    read_appended_rows,
)

EXPIRY_CUT_OFF = datetime(2025, 2, 1)


def lookup_upsert_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert agents: update existing last-seen timestamps, which a refresh never does, and insert new agents.

    Scans all page hits and returns the full lookup. In existing rows only the timestamp changes, and it never
    decreases.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    maintenance.upsert_last_seen(
        spark, table, [shop.source(spark, data_dir)], shop.rules(spark, data_dir)
    )
    return refresh_and_read_table(spark, table)


def lookup_compact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lookup by user agent to prevent join fan-out.

    Returns the rewritten lookup: one row per usable agent, with its row count before deduplication in
    `stored_rows`.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    maintenance.compact(spark, table)
    original_counts_df = (
        read_table(spark, data_dir, "agent_lookup")
        .groupBy(AGENT)
        .agg(count("*").alias("stored_rows"))
    )
    return refresh_and_read_table(spark, table).join(original_counts_df, AGENT)


def lookup_backfill_missed_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill agents that incremental refreshes miss because all their rows precede the watermark.

    Returns the appended rows.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    existing_files = list_data_files(spark, table)
    maintenance.backfill(
        spark, table, [shop.source(spark, data_dir)], shop.rules(spark, data_dir)
    )
    return read_appended_rows(spark, table, existing_files)


def lookup_reparse_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse all stored agents after a rule change, without scanning a source table.

    Returns the rewritten lookup: one row per usable agent, with its latest stored last-seen timestamp.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    maintenance.reparse(spark, table, shop.rules(spark, data_dir))
    return refresh_and_read_table(spark, table)


def lookup_apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override stored bot flags and device categories with manual review labels.

    Each column takes the agent's latest label for it, if there is one. Returns the full lookup; no rows are
    added or removed.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    maintenance.apply_reviews(
        spark, table, read_table(spark, data_dir, "agent_reviews")
    )
    return refresh_and_read_table(spark, table)


def lookup_expire_unseen(
    spark: SparkSession, data_dir: str, cut_off: datetime = EXPIRY_CUT_OFF
) -> DataFrame:
    """Delete agents that haven't been seen since `cut_off` from the lookup.

    An agent is retained if its stored last-seen timestamp, or the arrival time of any of its hits or actions,
    is at or after the cutoff. Returns the remaining rows.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    sources = [
        shop.source(spark, data_dir, name, timestamp_field="received_at")
        for name in shop.EVENT_TABLES
    ]
    maintenance.expire(spark, table, sources, cut_off)
    return refresh_and_read_table(spark, table)


def lookup_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each agent's bot flag and category, so past reports can be reproduced.

    Returns the history table. Version 1 is the stored lookup row and has a null `valid_from`; the current
    version has a null `valid_to`. Reviews that change nothing don't create a version.
    """
    table = shop.new_scratch_table_name(spark, "label_history")
    write_label_history(
        *read_tables(spark, data_dir, "agent_lookup", "agent_reviews"), table
    )
    return refresh_and_read_table(spark, table)
