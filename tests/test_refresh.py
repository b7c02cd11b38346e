"""Integration tests for lookup refresh and maintenance operations against real tables."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from devicebook.lookup import history, maintenance
from devicebook.lookup.batches import BatchProgress
from devicebook.lookup.journal import refresh_with_journal
from devicebook.lookup.refresh import refresh_lookup
from devicebook.plans import refresh, shop
from devicebook.settings import (
    RefreshSettings,
    SettingsError,
    SourceSettings,
    WatermarkSettings,
)
from devicebook.sources.datasets import read_table
from devicebook.sources.scratch import unique_name
from devicebook.sources.tables import refresh_and_read_table, describe_table
from devicebook.sources.writing import StagingArea, WriteMode, write_table
from tests import made_up
from tests.made_up import entry, hit
from tests.support import to_multiset, recorded_tasks


def january_timestamp(day, hour=12):
    return datetime(2025, 1, day, hour)


def make_refresh_settings(input_dir, table, **overrides):
    return RefreshSettings(
        (shop.source_settings(input_dir),), *table.split("."), **overrides
    )


def sightings(spark, table):
    return to_multiset(
        refresh_and_read_table(spark, table).select("user_agent", "last_seen_timestamp")
    )


@pytest.fixture(scope="module")
def rules(spark, awkward_dir):
    return shop.rules(spark, awkward_dir)


class FailingParser:
    """Parser that delegates to `rules` but fails the job on the given user agent."""

    def __init__(self, rules, agent):
        self.rules, self.agent = rules, agent

    def parse(self, agents_df):
        model_or_error = when(
            col("user_agent") == self.agent, raise_error("parser failed")
        ).otherwise(col("model"))
        return self.rules.parse(agents_df).withColumn("model", model_or_error)


def test_incremental_refresh_rereads_watermark_date_and_preserves_existing_rows(
    spark, tmp_path, rules
):
    hits = [
        hit(1, "known", january_timestamp(20)),
        hit(2, "boundary", january_timestamp(10, hour=1)),
        hit(3, "boundary", january_timestamp(25), partition_date=date(2025, 1, 9)),
        hit(4, "late", january_timestamp(9)),
        hit(5, " ", january_timestamp(11)),
        hit(6, None, january_timestamp(11)),
    ]
    input_dir = made_up.write_input_tables(
        tmp_path,
        page_hits=hits,
        agent_lookup=[entry("known", january_timestamp(10))] * 2,
    )
    table = shop.copy_lookup_to_scratch(spark, input_dir)

    first, second = (
        refresh_lookup(spark, make_refresh_settings(input_dir, table), rules)
        for _ in range(2)
    )

    assert (first.mode, first.watermark_date, first.rows_loaded) == (
        "incremental",
        date(2025, 1, 10),
        1,
    )
    assert (second.rows_loaded, second.batches, second.rows_after) == (0, 0, 3)
    assert sightings(spark, table) == {
        ("known", january_timestamp(10)): 2,
        ("boundary", january_timestamp(10, hour=1)): 1,
    }
    assert (
        maintenance.backfill(spark, table, [shop.source(spark, input_dir)], rules) == 1
    )


def test_future_timestamp_stalls_refresh_unless_ignored(spark, tmp_path, rules):
    lookup = [
        entry("known", january_timestamp(10)),
        entry("wrong clock", datetime(2999, 1, 1)),
    ]
    hits = [
        hit(1, "new", january_timestamp(11)),
        hit(2, "late", january_timestamp(8)),
        hit(3, "too late", january_timestamp(7)),
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, agent_lookup=lookup
    )
    table = shop.copy_lookup_to_scratch(spark, input_dir)

    stalled_report = refresh_lookup(
        spark, make_refresh_settings(input_dir, table), rules
    )
    watermark_settings = WatermarkSettings(lookback_days=2, ignore_future=True)
    guarded_report = refresh_lookup(
        spark,
        make_refresh_settings(input_dir, table, watermark=watermark_settings),
        rules,
    )

    assert (stalled_report.rows_loaded, guarded_report.watermark_date) == (
        0,
        date(2025, 1, 8),
    )
    assert {agent for agent, _ in sightings(spark, table)} == {
        "known",
        "wrong clock",
        "new",
        "late",
    }


def test_watermark_guard_uses_run_time_instead_of_wall_clock(spark, tmp_path, rules):
    lookup = [
        entry("known", january_timestamp(10)),
        entry("a month ahead", datetime(2025, 2, 20)),
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=[hit(1, "new", january_timestamp(11))], agent_lookup=lookup
    )
    overrides = {
        "watermark": WatermarkSettings(ignore_future=True),
        "run_time": "2025-02-20T00:30+01:00",
    }

    report = refresh_lookup(
        spark,
        make_refresh_settings(
            input_dir, shop.copy_lookup_to_scratch(spark, input_dir), **overrides
        ),
        rules,
    )

    assert (report.watermark_date, report.rows_loaded) == (date(2025, 1, 10), 1)
    assert to_multiset(
        refresh.lookup_guarded_refresh(spark, input_dir).select("user_agent")
    ) == to_multiset([("new",)])


@pytest.mark.parametrize("runs_per_scan", [2, history.RUNS_PER_SCAN])
def test_guarded_replay_handles_late_arriving_agents_and_clock_skew(
    spark, tmp_path, monkeypatch, runs_per_scan
):
    monkeypatch.setattr(history, "RUNS_PER_SCAN", runs_per_scan)
    hits = [
        hit(1, "first", january_timestamp(10)),
        hit(2, "late", january_timestamp(5), received_at=january_timestamp(12)),
        hit(3, "too late", january_timestamp(2), received_at=january_timestamp(12)),
        hit(
            4,
            "wrong clock",
            datetime(2038, 1, 1),
            received_at=january_timestamp(13),
            partition_date=date(2025, 1, 13),
        ),
        hit(5, "afterwards", january_timestamp(16)),
        hit(6, "after the last run", january_timestamp(17)),
    ]
    triggers = [
        {"message_id": day, "published_at": january_timestamp(day)}
        for day in (1, 11, 13, 15, 17)
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, run_triggers=triggers
    )
    unguarded, guarded = (
        dict(job(spark, input_dir).select("user_agent", "run_at").collect())
        for job in (refresh.lookup_scheduled_history, refresh.lookup_guarded_history)
    )
    assert unguarded == {
        "first": january_timestamp(11),
        "wrong clock": january_timestamp(15),
    }
    assert guarded == {
        **unguarded,
        "late": january_timestamp(13),
        "afterwards": january_timestamp(17),
    }


def test_catalog_source_with_timezone_aware_timestamps_is_read_in_utc(
    spark, table, rules
):
    def append_event(agent, timestamp):
        event_df = spark.sql(
            f"SELECT struct('{agent}' AS `raw agent`) AS client, TIMESTAMP '{timestamp}' AS at"
        )
        write_table(
            event_df.select(col("client.raw agent").alias("ua"), "at"),
            f"{table}_events",
            WriteMode.APPEND,
        )

    settings = RefreshSettings(
        (SourceSettings(f"{table}_events", "ua", "at", "at"),), *table.split(".")
    )
    append_event("first", "2025-01-10 01:00:00Z")
    refresh_lookup(spark, settings, rules)
    append_event("midnight", "2025-01-10 00:00:00Z")
    append_event("day before", "2025-01-09 23:59:59Z")
    refresh_lookup(spark, settings, rules)
    assert sightings(spark, table) == to_multiset(
        [
            ("first", january_timestamp(10, hour=1)),
            ("midnight", january_timestamp(10, hour=0)),
        ]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"agent_field": "agent"},
        {"agent_field": "user"},
        {"agent_field": "hit_id"},
        {"timestamp_field": "event_ts.inner"},
        {"partition_field": "current_date"},
        {"partition_field": ""},
        {"table": "no_such_table"},
    ],
)
def test_invalid_settings_are_rejected_before_namespace_is_created(
    spark, awkward_dir, rules, change
):
    namespace = unique_name("unborn")
    with pytest.raises(SettingsError):
        refresh_lookup(
            spark,
            RefreshSettings(
                (shop.source_settings(awkward_dir, **change),), namespace, "t"
            ),
            rules,
        )
    assert not spark.catalog.databaseExists(namespace)


def test_catalog_error_does_not_trigger_full_refresh(
    spark, awkward_dir, rules, monkeypatch
):
    table = shop.copy_lookup_to_scratch(spark, awkward_dir)
    rows_before = sightings(spark, table)

    def raise_connection_error(_):
        raise ConnectionError("catalog is down")

    monkeypatch.setattr(spark.catalog, "tableExists", raise_connection_error)
    with pytest.raises(ConnectionError):
        refresh_lookup(spark, make_refresh_settings(awkward_dir, table), rules)
    assert sightings(spark, table) == rows_before


def test_stopped_batched_load_resumes_without_losing_agents_behind_watermark(
    spark, tmp_path, table, rules
):
    hits = [hit(day, f"agent {day}", january_timestamp(day)) for day in range(1, 7)]
    hits += [
        hit(7, "misfiled", january_timestamp(7), partition_date=date(2024, 1, 1)),
        hit(8, "timeless", None),
    ]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=3,
        ordered_batches=True,
    )
    progress = []

    refresh_lookup(spark, settings, rules, progress.append, stop_after=1)
    assert {agent for agent, _ in sightings(spark, table)} == {
        "timeless",
        "agent 1",
        "agent 2",
    }
    first_batch_files = set(refresh_and_read_table(spark, table).inputFiles())
    resumed_report = refresh_lookup(spark, settings, rules, progress.append)

    assert sightings(spark, table) == to_multiset(
        (row["user_agent"], row["event_ts"]) for row in hits
    )
    assert first_batch_files < set(refresh_and_read_table(spark, table).inputFiles())
    assert progress == [
        BatchProgress(1, 3, 3, 3, january_timestamp(2)),
        BatchProgress(1, 2, 3, 3, january_timestamp(5)),
        BatchProgress(2, 2, 2, 5, january_timestamp(7)),
    ]
    assert (resumed_report.mode, refresh_lookup(spark, settings, rules).mode) == (
        "full",
        "incremental",
    )


def test_stop_after_sorts_only_required_days(spark, tmp_path, table, rules):
    hits = [
        hit(i, f"agent {i:04}", january_timestamp(1 + i // 100)) for i in range(3_000)
    ]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=150,
        ordered_batches=True,
    )
    progress = []
    with recorded_tasks(spark) as tasks:
        refresh_lookup(spark, settings, rules, progress.append, stop_after=1)

    assert sum(task.sent for task in tasks) < 1.2 * len(hits)
    assert progress == [BatchProgress(1, 20, 150, 150, january_timestamp(2))]
    assert sightings(spark, table) == to_multiset(
        (row["user_agent"], row["event_ts"]) for row in hits[:150]
    )


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3, 9])
def test_stop_after_is_exact_with_null_and_tied_timestamps(
    spark, tmp_path, table, rules, stop_after
):
    timestamps = [
        None,
        None,
        None,
        datetime(1969, 12, 31, 23),
        january_timestamp(1),
        january_timestamp(1),
        january_timestamp(1),
        january_timestamp(2),
    ]
    ordered_rows = [(f"agent {i}", timestamp) for i, timestamp in enumerate(timestamps)]
    hits = [
        hit(1, agent, timestamp)
        for agent, timestamp in [
            *reversed(ordered_rows),
            *ordered_rows,
            (None, None),
            (" ", None),
        ]
    ]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=2,
        ordered_batches=True,
    )
    progress = []

    refresh_lookup(spark, settings, rules, progress.append, stop_after)
    assert sightings(spark, table) == to_multiset(ordered_rows[: 2 * stop_after])
    assert [batch.batch_count for batch in progress] == [4] * min(stop_after, 4)
    assert refresh_lookup(spark, settings, rules).mode == (
        "full" if stop_after < 4 else "incremental"
    )
    assert sightings(spark, table) == to_multiset(ordered_rows)


def test_adopted_lookup_resumes_load_and_is_rebuilt_after_drop(spark, tmp_path, rules):
    hits = [hit(day, f"agent {day}", january_timestamp(day)) for day in range(1, 6)]
    hits.append(
        hit(6, "misfiled", january_timestamp(6), partition_date=date(2024, 1, 1))
    )
    source = shop.source_settings(
        made_up.write_input_tables(tmp_path / "shop", page_hits=hits)
    )

    def make_settings_for_new_process():
        namespace = unique_name("forgetful")
        return RefreshSettings(
            (source,),
            namespace,
            "Lookup",
            str(tmp_path / "100% kept"),
            2,
            ordered_batches=True,
        )

    first_settings = make_settings_for_new_process()
    second_settings = make_settings_for_new_process()
    refresh_lookup(spark, first_settings, rules, stop_after=1)
    adopt_settings = replace(
        second_settings,
        adopt_folder=describe_table(spark, first_settings.destination)["location"],
    )
    resumed, incremental = (
        refresh_lookup(spark, adopt_settings, rules) for _ in range(2)
    )
    spark.sql(f"DROP TABLE {second_settings.destination}")
    rebuilt = refresh_lookup(spark, second_settings, rules)

    assert (
        resumed.table_existed,
        resumed.mode,
        resumed.rows_loaded,
        resumed.rows_after,
    ) == (True, "full", 4, 6)
    assert (incremental.mode, incremental.rows_loaded) == ("incremental", 0)
    assert (rebuilt.table_existed, rebuilt.mode, rebuilt.rows_loaded) == (
        False,
        "full",
        6,
    )
    assert sightings(spark, second_settings.destination) == to_multiset(
        (row["user_agent"], row["event_ts"]) for row in hits
    )


def test_dropping_compacted_lookup_triggers_full_refresh(
    spark, awkward_dir, table, rules
):
    refresh_lookup(spark, make_refresh_settings(awkward_dir, table), rules)
    expected = to_multiset(refresh_and_read_table(spark, table))
    maintenance.compact(spark, table)
    spark.sql(f"DROP TABLE {table}")

    report = refresh_lookup(spark, make_refresh_settings(awkward_dir, table), rules)

    assert (report.table_existed, report.mode) == (False, "full")
    assert to_multiset(refresh_and_read_table(spark, table)) == expected


def test_rebuild_preserves_existing_rows_until_it_succeeds(spark, awkward_dir, rules):
    table = shop.copy_lookup_to_scratch(spark, awkward_dir)
    settings = make_refresh_settings(awkward_dir, table, rebuild=True)
    with pytest.raises(Exception, match="parser failed"):
        refresh_lookup(spark, settings, FailingParser(rules, made_up.TYPICAL_AGENTS[0]))
    assert to_multiset(refresh_and_read_table(spark, table)) == to_multiset(
        read_table(spark, awkward_dir, "agent_lookup")
    )

    rebuild_report, next_report = (
        refresh_lookup(spark, replace(settings, rebuild=rebuild), rules)
        for rebuild in (True, False)
    )
    assert (next_report.rows_loaded, next_report.rows_after) == (
        0,
        rebuild_report.rows_loaded,
    )


@pytest.mark.parametrize(
    ("batches_beyond_cores", "failing"), [(-1, -1), (-1, 1), (3, -1), (3, 2)]
)
def test_batch_failure_commits_only_earlier_batches_and_reports_progress(
    spark, tmp_path, table, rules, batches_beyond_cores, failing
):
    batch_count = max(2, spark.sparkContext.defaultParallelism + batches_beyond_cores)
    hits = [
        hit(i, f"agent {i:04}", january_timestamp(1)) for i in range(2 * batch_count)
    ]
    agents = [row["user_agent"] for row in hits]
    committed_batches = failing % batch_count
    progress = []
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=2,
        ordered_batches=True,
    )

    def on_batch(batch):
        progress.append(
            (
                batch.batch_no,
                batch.failed,
                batch.rows_total,
                refresh_and_read_table(spark, table).count(),
            )
        )

    with pytest.raises(Exception, match="parser failed"):
        refresh_lookup(
            spark,
            settings,
            FailingParser(rules, agents[2 * committed_batches + 1]),
            on_batch,
        )
    assert (
        sorted(agent for agent, _ in sightings(spark, table).elements())
        == agents[: 2 * committed_batches]
    )
    assert progress[:-1] == [
        (batch_no, False, 2 * batch_no, 2 * batch_no)
        for batch_no in range(1, committed_batches + 1)
    ]
    assert progress[-1] == (
        committed_batches + 1,
        True,
        2 * committed_batches,
        2 * committed_batches,
    )

    refresh_lookup(spark, replace(settings, ordered_batches=False), rules)
    assert sorted(agent for agent, _ in sightings(spark, table).elements()) == agents


def test_publish_failure_leaves_no_gap_in_committed_batches(
    spark, tmp_path, table, rules, monkeypatch
):
    hits = [hit(i, f"agent {i:04}", january_timestamp(1)) for i in range(192)]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=3,
        ordered_batches=True,
    )
    original_publish = StagingArea.publish
    publish_calls = []

    def fail_on_second_publish(staging_area, staged_file):
        publish_calls.append(staged_file)
        if len(publish_calls) == 2:
            raise ConnectionError("storage is down")
        original_publish(staging_area, staged_file)

    monkeypatch.setattr(StagingArea, "publish", fail_on_second_publish)
    with pytest.raises(ConnectionError):
        refresh_lookup(spark, settings, rules)
    assert sightings(spark, table) == to_multiset(
        (row["user_agent"], january_timestamp(1)) for row in hits[:3]
    )


def test_batched_load_does_not_repeat_file_listing_per_batch(
    spark, tmp_path, table, rules
):
    hits = [hit(i, f"agent {i}", january_timestamp(1)) for i in range(16)]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=1,
        ordered_batches=True,
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert refresh_lookup(spark, settings, rules).batches == len(hits)
    assert files_discovered.getCount() - count_before < 4 * len(hits)


@pytest.mark.parametrize("is_cached", [False, True])
def test_each_batch_is_visible_to_session_when_reported(
    spark, tmp_path, table, rules, is_cached
):
    hits = [hit(i, f"agent {i}", january_timestamp(1)) for i in range(3)]
    settings = make_refresh_settings(
        made_up.write_input_tables(tmp_path, page_hits=hits),
        table,
        batch_size=1,
        ordered_batches=True,
    )
    row_counts = []

    def on_batch(batch):
        if is_cached and batch.batch_no == 1:
            spark.catalog.cacheTable(table)
        row_counts.append(spark.table(table).count())

    refresh_lookup(spark, settings, rules, on_batch)
    spark.catalog.uncacheTable(table)
    assert row_counts == [1, 2, 3]


def test_journal_records_batches_committed_before_failure(
    spark, tmp_path, table, rules
):
    input_dir = made_up.write_input_tables(
        tmp_path,
        page_hits=[
            hit(day, f"agent {day}", january_timestamp(day)) for day in range(1, 6)
        ],
    )
    settings = make_refresh_settings(input_dir, table, batch_size=2)
    journal_table = f"{table}_journal"
    with pytest.raises(Exception, match="parser failed"):
        refresh_with_journal(
            spark, settings, FailingParser(rules, "agent 4"), journal_table
        )
    for _ in range(2):
        refresh_with_journal(spark, settings, rules, journal_table)
    assert sorted(
        map(tuple, refresh_and_read_table(spark, journal_table).collect())
    ) == [
        (1, 1, 3, "stored", 2, 2, january_timestamp(2)),
        (1, 2, 3, "failed", 0, 2, january_timestamp(2)),
        (2, 1, 2, "stored", 2, 4, january_timestamp(4)),
        (2, 2, 2, "stored", 1, 5, january_timestamp(5)),
        (3, 0, 0, "nothing_new", 0, 5, january_timestamp(5)),
    ]


@pytest.mark.parametrize(
    "repair",
    ["upsert_last_seen", "compact", "backfill", "reparse", "apply_reviews", "expire"],
)
def test_maintenance_operations_are_idempotent(spark, awkward_dir, rules, repair):
    sources = [shop.source(spark, awkward_dir)]
    args_by_operation = {
        "upsert_last_seen": (sources, rules),
        "compact": (),
        "backfill": (sources, rules),
        "reparse": (rules,),
        "apply_reviews": (read_table(spark, awkward_dir, "agent_reviews"),),
        "expire": (sources, datetime(2025, 3, 15)),
    }
    table = shop.copy_lookup_to_scratch(spark, awkward_dir)
    snapshots = [to_multiset(refresh_and_read_table(spark, table))]
    for _ in range(2):
        getattr(maintenance, repair)(spark, table, *args_by_operation[repair])
        snapshots.append(to_multiset(refresh_and_read_table(spark, table)))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_maintenance_preserves_presence_columns_of_multi_source_lookup(
    spark, awkward_dir, table, rules
):
    sources = [
        shop.source(spark, awkward_dir, name, presence_column=f"in_{name}")
        for name in shop.EVENT_TABLES
    ]
    refresh_lookup(
        spark,
        RefreshSettings(
            tuple(source.settings for source in sources), *table.split(".")
        ),
        rules,
    )
    expected = to_multiset(refresh_and_read_table(spark, table))
    maintenance.compact(spark, table)
    maintenance.reparse(spark, table, rules)
    maintenance.upsert_last_seen(spark, table, sources, rules)
    assert to_multiset(refresh_and_read_table(spark, table)) == expected


def test_failed_reparse_preserves_existing_rows(spark, awkward_dir, rules):
    table = shop.copy_lookup_to_scratch(spark, awkward_dir)
    with pytest.raises(Exception, match="parser failed"):
        maintenance.reparse(
            spark, table, FailingParser(rules, made_up.TYPICAL_AGENTS[0])
        )
    assert to_multiset(refresh_and_read_table(spark, table)) == to_multiset(
        read_table(spark, awkward_dir, "agent_lookup")
    )


def test_settings_are_validated_on_construction():
    with pytest.raises(SettingsError, match="unknown settings: tabel"):
        RefreshSettings.from_mapping({"tabel": "lookup"})
    with pytest.raises(SettingsError, match="missing settings: agent_field"):
        RefreshSettings.from_environment({"DEVICEBOOK_SOURCE_TABLE": "events"})
    with pytest.raises(SettingsError, match="batch_size"):
        RefreshSettings.from_environment({"DEVICEBOOK_BATCH_SIZE": "many"})
    with pytest.raises(SettingsError, match="lookback_days"):
        WatermarkSettings(lookback_days=-1)
    with pytest.raises(SettingsError, match="run_time"):
        make_refresh_settings("shop", "marketing.lookup", run_time="yesterday")
