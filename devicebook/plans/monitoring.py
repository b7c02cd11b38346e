"""Jobs that monitor the lookup and its refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.analysis import health
from devicebook.sources.datasets import read_table, read_tables


def lookup_watermark_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark and how much data an incremental refresh would scan, without running one.

    Returns a single row with both tables' row counts, the row and partition counts at or after the watermark,
    the count of rows with a null partition date, and the watermark's lag in days behind the latest partition.
    """
    return health.measure_watermark_scan(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def lookup_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stored lookup.

    Returns one row per check, with its failing row count. The checks are missing_key, repeated_key,
    conflicting_key, missing_attribute, bad_category, bot_mismatch and missing_last_seen.
    """
    return health.audit_lookup_quality(read_table(spark, data_dir, "agent_lookup"))


def watermark_lookback_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare extra rows scanned with extra agents found, to help tune `lookback_days`.

    Returns one row for each lookback of 0, 1, 3, 7, 14 and 28 days, with counts of rows scanned and of new
    agents found and missed.
    """
    return health.evaluate_lookbacks(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def watermark_stalling_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new agents whose future-dated events would advance the watermark and stall later refreshes.

    Returns one row per such agent, with the last-seen timestamp that would be stored, `rows_ahead` (rows dated
    after the latest arrival date) and `days_ahead` (days during which refreshes would find nothing).
    """
    return health.find_future_dated_agents(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def lookup_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's traffic covered by the lookup, which drops when refreshes stall.

    Returns one row per partition, with row counts for missing, known and unknown agents. `coverage` is the
    fraction of rows with an agent that match the lookup.
    """
    return health.compute_daily_coverage(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def agent_discovery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agents first seen each day, to track lookup growth and parsing load.

    Returns one row per arrival date, with counts of active agents, new agents and agents seen only on that day,
    plus the running total.
    """
    return health.compute_daily_agent_counts(read_table(spark, data_dir, "page_hits"))


def agent_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 unlabelled agents per device category for manual review.

    Returns one row per sampled agent, with its category's population size. Sampling is deterministic.
    """
    return health.sample_for_review(
        *read_tables(spark, data_dir, "agent_lookup", "agent_reviews")
    )
