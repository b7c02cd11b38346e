"""Jobs that analyse visitor journeys over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.analysis import identity, journeys
from devicebook.sources.datasets import read_table, read_tables


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits on inactivity gaps of over 30 minutes, for reporting visits by device.

    Returns one row per session, with its start, end, hit count, distinct agent count and the device of its first hit.
    """
    return journeys.sessionize(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel by device, from first product view to an order within a week.

    Returns one row per entry device category, with the number of visitors who viewed, added to cart, checked out
    and ordered, in that sequence, and the `conversion` rate from first step to last.
    """
    return journeys.compute_funnel(
        *read_tables(spark, data_dir, "tracked_actions", "agent_lookup")
    )


def order_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to a device, including server-side orders without a user agent.

    Returns one row per order. `origin` is 'order' if the order's own agent was used, 'page_hit' if the agent came
    from the visitor's latest hit in the preceding 24 hours, and 'none' otherwise.
    """
    return journeys.attribute_orders_to_devices(
        *read_tables(spark, data_dir, "tracked_actions", "page_hits", "agent_lookup")
    )


def visitor_browser_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count browser upgrades, rollbacks and switches between each visitor's consecutive hits.

    Returns one row per transition between (browser, version) pairs, with its count, distinct visitor count and
    time of first occurrence.
    """
    return journeys.count_browser_transitions(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )


def agent_upgrade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace visitors' transitions to newer user agents to find which agent superseded each one.

    Returns one row per agent, with its most frequent successor (`next_agent`), the end of its upgrade chain
    (`final_agent`) and the number of `steps` to reach it.
    """
    return journeys.find_upgrade_chains(read_table(spark, data_dir, "page_hits"))


def person_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitors linked by shared accounts to count devices per person or household.

    Returns one row per visitor in either source, with its group, identified by the minimum visitor ID, and the
    group's visitor, account and agent counts.
    """
    return identity.resolve_identities(
        *read_tables(spark, data_dir, "page_hits", "tracked_actions")
    )


def device_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by the device category of each visitor's first hit.

    Returns one row per cohort and week through the last week with a non-bot hit, including weeks in which the
    cohort had no active visitors.
    """
    return journeys.retention(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )
