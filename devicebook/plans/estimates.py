"""Approximate analytics jobs based on sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.analysis import sketches
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators import bloom
from devicebook.plans import shop
from devicebook.schema import AGENT
from devicebook.sources.datasets import read_table, read_tables
from devicebook.sources.tables import refresh_and_read_table
from devicebook.sources.writing import write_table


def approx_distinct_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches to estimate distinct counts over any date range without rescanning the data.

    Returns one row per partition, with its exact row count and the estimated distinct agents and visitors for
    that day and the trailing week. The standard error is 0.8%.
    """
    table_name = shop.new_scratch_table_name(spark, "daily_sketches")
    write_table(
        sketches.daily_sketches(read_table(spark, data_dir, "page_hits")), table_name
    )
    return sketches.estimate_distinct_counts(refresh_and_read_table(spark, table_name))


def approx_known_agent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the lookup keys to detect definitely new agents without reading the lookup table.

    Returns one row per usable agent. `maybe_known` is true for all stored agents, with a false positive rate of
    about 1 in 2,000.
    """
    hits_df, lookup_df = read_tables(spark, data_dir, "page_hits", "agent_lookup")
    table_name = shop.new_scratch_table_name(spark, "known_agents_filter")
    write_table(bloom.build_filter(lookup_df, AGENT), table_name)
    return bloom.might_contain(
        refresh_and_read_table(spark, table_name),
        filter_usable_agents(hits_df).select(AGENT).distinct(),
        AGENT,
        "maybe_known",
    )


def approx_heavy_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (agents with at least 0.5% of traffic) without keeping a count for every agent.

    Returns one row per heavy hitter, with its row count and `total_rows`, the number of rows that have an agent.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "page_hits"))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hit arrival delays to show how much late-arriving data an incremental refresh can miss.

    Returns one row per device category, with the median, 90th and 99th percentile delay in seconds, each with a
    rank error of at most 0.05%.
    """
    return sketches.compute_arrival_delays(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )
