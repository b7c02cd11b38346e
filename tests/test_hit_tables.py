"""Tests for incremental loads and in-place repairs of hit tables, and the daily metrics derived from them."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from devicebook.analysis import daily_figures
from devicebook.analysis.daily_figures import TrafficTables, run_traffic_load
from devicebook.analysis.enrichment import (
    HitLoadResult,
    load_hits,
    repair_enriched_hits,
    write_enriched_hits,
)
from devicebook.plans import shop
from devicebook.sources.datasets import read_table, read_tables
from devicebook.sources.scratch import get_scratch_root
from devicebook.sources.tables import (
    refresh_and_read_table,
    list_data_files,
    scratch_namespace,
)
from tests import made_up
from tests.made_up import entry, hit
from tests.support import simulate_large_tables, to_multiset, recorded_tasks

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 1, day, 12) for day in (6, 7, 8))


@pytest.fixture
def delivered(spark, tmp_path_factory):
    def make_hits_df(*hits):
        input_dir = made_up.write_input_tables(
            tmp_path_factory.mktemp("delivered"), page_hits=list(hits)
        )
        return read_table(spark, input_dir, "page_hits")

    return make_hits_df


@pytest.mark.parametrize("lost", [None, "", "_quarantine"])
def test_load_hits_is_idempotent_even_after_partial_write(
    spark, awkward_dir, table, lost
):
    raw_df = read_table(spark, awkward_dir, "page_hits")
    load_hits(raw_df, table, f"{table}_quarantine")
    if lost is not None:
        spark.sql(f"DROP TABLE {table}{lost}")
    rerun_result = load_hits(raw_df, table, f"{table}_quarantine")

    loaded_df, quarantined_df = (
        refresh_and_read_table(spark, name).select(raw_df.columns)
        for name in (table, f"{table}_quarantine")
    )
    assert (rerun_result == HitLoadResult(0, 0)) == (lost is None)
    assert to_multiset(loaded_df) + to_multiset(quarantined_df) == to_multiset(raw_df)
    assert all("partition_date=" in file for file in loaded_df.inputFiles())


@pytest.mark.parametrize("window", [None, timedelta(days=1)])
def test_incremental_load_preserves_and_deduplicates_against_existing_hits(
    spark, table, delivered, window
):
    quarantine_table = f"{table}_quarantine"
    load_hits(
        delivered(hit(1, "Wren", MONDAY), hit(2, None, MONDAY)), table, quarantine_table
    )
    files_before = list_data_files(spark, table)
    retries = [hit(hit_id, "Wren", MONDAY, received_at=TUESDAY) for hit_id in (1, 2)]

    assert load_hits(
        delivered(*retries, hit(3, "Lark", TUESDAY)), table, quarantine_table, window
    ) == HitLoadResult(1, 2)
    assert files_before < list_data_files(spark, table)
    assert to_multiset(
        refresh_and_read_table(spark, table).select("hit_id")
    ) == to_multiset([(1,), (3,)])
    quarantined_df = refresh_and_read_table(spark, quarantine_table).select(
        "hit_id", "status"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [(1, "repeat"), (2, "no_agent"), (2, "repeat")]
    )


def test_repair_rewrites_only_partitions_with_newly_matched_agents_and_is_idempotent(
    spark, tmp_path, table
):
    hits = [
        hit(1, "known", MONDAY),
        hit(2, "never known", MONDAY),
        hit(3, "known", TUESDAY),
        hit(4, "gained", TUESDAY),
    ]
    lookup = [
        entry("known", MONDAY, device_category="Tablet"),
        entry("gained", MONDAY, device_category="Mobile"),
    ]
    hits.append(hit(5, "gained", None, partition_date=None))
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, agent_lookup=lookup
    )
    hits, lookup = read_tables(spark, input_dir, "page_hits", "agent_lookup")
    write_enriched_hits(hits, lookup.filter("user_agent = 'known'"), table)
    files_before = list_data_files(spark, table)

    assert repair_enriched_hits(lookup, table) == 2
    files_after = list_data_files(spark, table)
    assert (
        repair_enriched_hits(lookup, table) == 0
        and list_data_files(spark, table) == files_after
    )
    assert files_before & files_after == {
        file for file in files_before if "2025-01-06" in file
    }
    categories = dict(
        refresh_and_read_table(spark, table)
        .select("hit_id", "device_category")
        .collect()
    )
    assert categories == {
        1: "Tablet",
        2: "Unknown",
        3: "Tablet",
        4: "Mobile",
        5: "Mobile",
    }


@pytest.mark.parametrize("last_step", ["_append_hits", "replace_partitions"])
def test_failed_traffic_load_completes_on_retry(
    spark, awkward_dir, delivered, monkeypatch, last_step
):
    tables = TrafficTables.within(scratch_namespace(spark))
    rules = shop.rules(spark, awkward_dir)
    sunday = datetime(2025, 1, 5)
    first_batch_df = delivered(
        hit(1, "Seekbot/3", MONDAY, visitor_id=1), hit(2, None, sunday, visitor_id=1)
    )
    late_hits = [
        hit(i, "Seekbot/4", MONDAY, received_at=TUESDAY, visitor_id=i) for i in (1, 3)
    ]
    run_traffic_load(first_batch_df, TUESDAY, rules, tables)
    original_step = getattr(daily_figures, last_step)

    def fail_after_step(*args):
        original_step(*args)
        raise ConnectionError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_figures, last_step, fail_after_step)
        run_traffic_load(delivered(*late_hits), WEDNESDAY, rules, tables)
    run_traffic_load(delivered(*late_hits), WEDNESDAY, rules, tables)
    run_traffic_load(first_batch_df, TUESDAY, rules, tables)

    expected_current = [
        (TUESDAY, date(2025, 1, 5), "Unknown", 1, 1, 1),
        (WEDNESDAY, date(2025, 1, 6), "Bot", 2, 2, 1),
    ]
    published_df = refresh_and_read_table(spark, tables.published)
    assert to_multiset(published_df) == to_multiset(
        [*expected_current, (TUESDAY, date(2025, 1, 6), "Bot", 1, 1, 1)]
    )
    assert to_multiset(
        refresh_and_read_table(spark, tables.figures).select(published_df.columns)
    ) == to_multiset(expected_current)
    assert (
        refresh_and_read_table(spark, tables.hits).count(),
        refresh_and_read_table(spark, tables.lookup).count(),
    ) == (3, 2)


def test_traffic_load_scans_source_and_unchanged_partitions_once(
    spark, awkward_dir, delivered
):
    tables = TrafficTables.within(scratch_namespace(spark))
    rules = shop.rules(spark, awkward_dir)
    backlog_size = 5_000
    source_df = delivered(
        *[hit(hit_id, "Wren", MONDAY) for hit_id in range(backlog_size)],
        hit(backlog_size, "Lark", TUESDAY),
    )
    run_traffic_load(source_df.filter("day(received_at) = 6"), TUESDAY, rules, tables)

    with simulate_large_tables(spark), recorded_tasks(spark) as tasks:
        run_traffic_load(
            source_df.filter("day(received_at) = 7"), WEDNESDAY, rules, tables
        )
    assert sum(task.scanned for task in tasks) < 2.1 * backlog_size
    assert not list(Path(get_scratch_root(spark)).glob("devicebook/*/deliveries_*"))
    published_df = refresh_and_read_table(spark, tables.published).select(
        "run_at", "new_hits"
    )
    assert to_multiset(published_df) == to_multiset(
        [(TUESDAY, backlog_size), (WEDNESDAY, 1)]
    )


def test_traffic_load_publishes_null_date_partition_and_skips_dates_with_only_retries(
    spark, awkward_dir, delivered
):
    tables = TrafficTables.within(scratch_namespace(spark))
    rules = shop.rules(spark, awkward_dir)
    retry = hit(1, "Seekbot/4", MONDAY, received_at=TUESDAY)
    null_date_hit = hit(
        2, None, None, received_at=TUESDAY, partition_date=None, visitor_id=None
    )
    run_traffic_load(
        delivered(hit(1, "Seekbot/3", MONDAY, visitor_id=1)), TUESDAY, rules, tables
    )
    for hours, hits in enumerate([(retry, null_date_hit, null_date_hit), (retry,), ()]):
        run_traffic_load(
            delivered(*hits), WEDNESDAY + timedelta(hours=hours), rules, tables
        )

    expected = [
        (TUESDAY, date(2025, 1, 6), "Bot", 1, 1, 1),
        (WEDNESDAY, None, "Unknown", 1, 0, 1),
    ]
    assert to_multiset(refresh_and_read_table(spark, tables.published)) == to_multiset(
        expected
    )
    assert to_multiset(
        refresh_and_read_table(spark, tables.lookup).select("user_agent")
    ) == to_multiset([("Seekbot/3",)])


def test_restarted_traffic_load_publishes_stored_hits_without_redelivery(
    spark, awkward_dir, delivered, monkeypatch
):
    tables = TrafficTables.within(scratch_namespace(spark))
    rules = shop.rules(spark, awkward_dir)

    def raise_connection_error(*args):
        raise ConnectionError("storage is down")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily_figures, "append_absent", raise_connection_error)
        run_traffic_load(
            delivered(hit(1, "Seekbot/3", MONDAY)), WEDNESDAY, rules, tables
        )
    run_traffic_load(delivered(hit(2, None, TUESDAY)), WEDNESDAY, rules, tables)

    published_df = refresh_and_read_table(spark, tables.published).select(
        "partition_date", "device_category", "new_hits"
    )
    assert to_multiset(published_df) == to_multiset(
        [(date(2025, 1, 6), "Bot", 1), (date(2025, 1, 7), "Unknown", 1)]
    )
