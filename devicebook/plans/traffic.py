"""Jobs that report traffic by device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.analysis import scrapers, traffic
from devicebook.sources.datasets import read_table, read_tables


def device_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily non-bot traffic by device category, to spot shifts between devices.

    Returns one row per received date and category with hit and visitor counts, the share of that day's traffic,
    and the share one week earlier.
    """
    return traffic.compute_daily_share(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by device category, OS and browser, with subtotals.

    `level` ranges from 0 (the grand total) to 3. Each row has the hit row count and exact distinct counts of
    visitors and user agents.
    """
    return traffic.rollup(*read_tables(spark, data_dir, "page_hits", "agent_lookup"))


def browser_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly adoption of each browser's major versions.

    Returns one row per week, browser and major version with the number of visitors whose highest version it was,
    their `share`, and the cumulative share on that version or newer (`share_at_least`).
    """
    return traffic.compute_version_adoption(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def os_support_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest minimum supported version of each OS that still covers 95% of its non-bot traffic.

    Returns one row per OS with that version (`floor_version`), the total hit row count, the count on older
    versions (`rows_below`), and the number of distinct versions.
    """
    return traffic.compute_min_supported_versions(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def top_device_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each brand's top five models by non-bot visitors, for choosing test devices.

    Returns one row per brand and rank, with distinct visitor counts for the model and for the whole brand.
    """
    return traffic.get_top_models(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def cross_device_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signed-in accounts by the combination of Desktop, Mobile and Tablet devices they use.

    Returns one row per combination (e.g. 'Desktop+Mobile') and first category used, with the account count and
    its share of the total.
    """
    return traffic.compute_account_device_mix(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def bot_traffic_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each page's traffic comes from known bots.

    Returns one row per page with total hits, bot hits and their share, hits from bots that identify as a desktop,
    mobile or tablet device (`disguised_hits`), and the bot with the most hits.
    """
    return traffic.summarize_bots_by_page(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def undeclared_bot_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors with at least 30 hits in a minute whose user agent isn't flagged as a bot in the lookup.

    Returns one row per such visitor and user agent, with the peak hit count in any 60-second window, that
    window's start time, and the total hit count.
    """
    return scrapers.detect_bursts(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def agent_rotation_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with ten or more user agents in a clock hour, typical of scrapers that bloat the lookup.

    Returns one row per such address and hour with user agent, hit row and visitor counts. `own_agents` counts the
    user agents seen only from that address, which distinguishes a scraper from a shared gateway.
    """
    return scrapers.detect_agent_rotation(read_table(spark, data_dir, "page_hits"))
