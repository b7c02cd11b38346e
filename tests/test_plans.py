"""Tests for the physical plan properties that let the jobs scale to large, skewed tables."""

import re
from datetime import date

import pytest

from devicebook.lookup import worklist
from devicebook.plans import monitoring, refresh, rules, shop, traffic
from devicebook.settings import SourceSettings
from devicebook.sources.datasets import read_table
from devicebook.sources.writing import write_table
from tests.support import simulate_large_tables, get_query_plan

SINCE_DATE = date(2025, 3, 12)


def get_scan_stages(df):
    """Return the plan text of each stage that scans a table and feeds a shuffle."""
    return [
        stage
        for stage in get_query_plan(df).split("- Exchange ")[1:]
        if "FileScan" in stage
    ]


def test_watermark_prunes_source_partitions(spark, awkward_dir, table):
    write_table(
        read_table(spark, awkward_dir, "page_hits"),
        table,
        partition_by=["partition_date"],
    )
    source = worklist.Source.open(
        spark, SourceSettings(table, "user_agent", "event_ts", "partition_date")
    )
    plan = get_query_plan(source.sightings(SINCE_DATE), "formatted")
    assert re.search(r"PartitionFilters: .*partition_date#\d+ >= 2025-03-12", plan)
    assert "ReadSchema: struct<user_agent:string,event_ts:timestamp_ntz>" in plan


def test_unpartitioned_scan_pushes_down_watermark_and_prunes_nested_fields(
    spark, awkward_dir
):
    plan = get_query_plan(
        shop.source(spark, awkward_dir, "tracked_actions").sightings(SINCE_DATE),
        "formatted",
    )
    assert "GreaterThanOrEqual(occurred_at,2025-03-12T00:00)" in plan
    assert (
        "ReadSchema: struct<context:struct<agent:string>,occurred_at:timestamp_ntz>"
        in plan
    )


def test_new_agent_detection_shuffles_once_after_partial_aggregation(
    spark, awkward_dir
):
    with simulate_large_tables(spark):
        plan = get_query_plan(refresh.agents_new_since_watermark(spark, awkward_dir))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange .*\n.*HashAggregate.*partial_max", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        monitoring.agent_review_sample,
        monitoring.lookup_coverage_daily,
        monitoring.watermark_lookback_gain,
        monitoring.watermark_stalling_agents,
        rules.lookup_reparse_impact,
        traffic.agent_rotation_by_address,
        traffic.os_support_floor,
    ],
)
def test_rows_are_aggregated_before_shuffle(spark, awkward_dir, job):
    with simulate_large_tables(spark):
        stages = get_scan_stages(job(spark, awkward_dir))
    assert stages and all(
        "Aggregate" in stage.partition("FileScan")[0] for stage in stages
    )


@pytest.mark.parametrize("job", [rules.agent_rule_matches, rules.rule_overlaps])
def test_patterns_are_evaluated_once_per_distinct_agent(spark, awkward_dir, job):
    before_shuffle, _, after_shuffle = get_query_plan(
        job(spark, awkward_dir), "formatted"
    ).partition(") Exchange")
    assert "Wren/" in after_shuffle and "Wren/" not in before_shuffle
