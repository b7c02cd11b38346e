"""Jobs that build and refresh the lookup."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, struct, when

from devicebook.analysis import health
from devicebook.lookup import history, maintenance, worklist
from devicebook.lookup.batches import Batches
from devicebook.lookup.journal import refresh_with_journal
from devicebook.lookup.refresh import (
    RefreshReport,
    append_parser_records,
    refresh_lookup,
)
from devicebook.parsing.community import CommunityRules
from devicebook.parsing.records import Parser, to_lookup_rows
from devicebook.plans import shop
from devicebook.schema import AGENT, LAST_SEEN, LOOKUP_SCHEMA
from devicebook.session import run_concurrently
from devicebook.settings import RefreshSettings, SourceSettings, WatermarkSettings
from devicebook.sources.datasets import read_table, read_tables
from devicebook.sources.literals import create_literal_df
from devicebook.sources.scratch import new_scratch_path, unique_name
from devicebook.sources.sql import quote_name
from devicebook.sources.tables import (
    create_table,
    refresh_and_read_table,
    list_data_files,
    read_appended_rows,
    read_data_files,
)

# The shop's hits arrive up to six days late, and clock skew puts some event times years in the future.
GUARDED_WATERMARK = WatermarkSettings(lookback_days=7, ignore_future=True)

_REPORT_SCHEMA = (
    "call_no int, namespace_existed boolean, table_existed boolean, watermark_date date, mode string, "
    "rows_loaded bigint, batches bigint, rows_after bigint"
)


def agents_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unfiltered candidate agents for a full refresh, to estimate the parsing workload.

    Returns one row per distinct agent in the page hits, including null and blank ones, with its latest event time.
    `position` numbers the rows from oldest to newest, and `batch_no` groups them into batches of 10,000.
    """
    batches = Batches.cut(worklist.last_seen([shop.source(spark, data_dir)]))
    return batches.agents.select("position", AGENT, LAST_SEEN, "batch_no")


def agents_new_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unfiltered candidate agents for an incremental refresh, to preview what the next run would parse.

    Returns one row per agent, including null and blank ones, that is missing from the lookup and appears in a
    partition on or after the watermark date. The result is empty if the lookup has no watermark.
    """
    return worklist.find_new_agents_since_watermark(
        [shop.source(spark, data_dir)], read_table(spark, data_dir, "agent_lookup")
    )


def lookup_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from all page hits, as in an initial load.

    Creates the namespace and the table, and returns the table: one parsed row per usable agent.
    """
    settings = _initial_run_settings(spark, shop.source_settings(data_dir))
    refresh_lookup(spark, settings, shop.rules(spark, data_dir))
    return refresh_and_read_table(spark, settings.destination)


def lookup_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored lookup incrementally, scanning only partitions on or after its watermark.

    Returns the full lookup: the existing rows unchanged, plus one row per new agent.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    refresh_lookup(
        spark,
        _incremental_run_settings(table, shop.source_settings(data_dir)),
        shop.rules(spark, data_dir),
    )
    return refresh_and_read_table(spark, table)


def lookup_configured_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental refresh against the shop actions by changing only the source settings.

    The actions table is unpartitioned and stores the user agent in a struct. Returns the appended rows.
    """
    source = shop.source_settings(data_dir, "tracked_actions")
    return _refresh_and_get_appended_rows(
        spark,
        data_dir,
        _incremental_run_settings(shop.copy_lookup_to_scratch(spark, data_dir), source),
    )


def lookup_guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental refresh that tolerates late-arriving hits and clock skew.

    The scan starts a week before the latest stored last-seen timestamp at or before the run time. The run time is
    set to the latest arrival time, so the result doesn't depend on the current date. Returns the appended rows.
    """
    settings = _incremental_run_settings(
        shop.copy_lookup_to_scratch(spark, data_dir), shop.source_settings(data_dir)
    )
    max_received_at = (
        read_table(spark, data_dir, "page_hits").agg(F.max("received_at")).first()[0]
    )
    settings = replace(
        settings,
        watermark=GUARDED_WATERMARK,
        run_time=max_received_at and max_received_at.isoformat(),
    )
    return _refresh_and_get_appended_rows(spark, data_dir, settings)


def lookup_multi_source_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one lookup from page hits and shop actions, parsing agents found in both only once.

    Returns the lookup, with `in_page_hits` and `in_tracked_actions` indicating which sources contain each agent.
    """
    sources = [
        shop.source_settings(data_dir, name, presence_column=f"in_{name}")
        for name in shop.EVENT_TABLES
    ]
    settings = _initial_run_settings(spark, *sources)
    refresh_lookup(spark, settings, shop.rules(spark, data_dir))
    return refresh_and_read_table(spark, settings.destination)


def lookup_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled entry point from each possible catalog state, reporting the refresh mode and rows loaded.

    Returns one `RefreshReport` row per `call_no`: 1 starts with no namespace or table, 2 reruns on the output of
    call 1, 3 starts from the stored lookup, and 4 starts from an empty table.
    """
    source = shop.source_settings(data_dir)
    rules = shop.rules(spark, data_dir)

    def run_initial_load_and_rerun() -> list[RefreshReport]:
        settings = _initial_run_settings(spark, source)
        return [
            refresh_lookup(spark, settings, rules),
            refresh_lookup(spark, settings, rules),
        ]

    def refresh_existing_lookup() -> list[RefreshReport]:
        return [
            refresh_lookup(
                spark,
                _incremental_run_settings(
                    shop.copy_lookup_to_scratch(spark, data_dir), source
                ),
                rules,
            )
        ]

    def refresh_empty_lookup() -> list[RefreshReport]:
        table = shop.new_scratch_table_name(spark)
        create_table(spark, table, LOOKUP_SCHEMA)
        return [refresh_lookup(spark, _incremental_run_settings(table, source), rules)]

    (first, second), (third,), (fourth,) = run_concurrently(
        spark,
        [run_initial_load_and_rerun, refresh_existing_lookup, refresh_empty_lookup],
    )
    rows = [
        (call_no, *astuple(report))
        for call_no, report in enumerate((first, second, third, fourth), start=1)
    ]
    return create_literal_df(spark, rows, _REPORT_SCHEMA)


def lookup_forced_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a deduplicated lookup from the page hits using both methods, counting added and removed agents.

    Returns one row per `route`: 'drop' drops the table before a normal refresh, and 'setting' enables the
    `rebuild` setting. Each row has fields from the refresh report and a before/after comparison of the table.
    """
    source = shop.source_settings(data_dir)
    rules = shop.rules(spark, data_dir)

    def rebuild(method: str) -> DataFrame:
        table = shop.copy_lookup_to_scratch(spark, data_dir)
        maintenance.compact(spark, table)
        if method == "drop":
            spark.sql(f"DROP TABLE {quote_name(table)}")
        report = refresh_lookup(
            spark,
            replace(
                _incremental_run_settings(table, source), rebuild=method == "setting"
            ),
            rules,
        )
        changes_df = health.summarize_lookup_changes(
            read_table(spark, data_dir, "agent_lookup"),
            refresh_and_read_table(spark, table),
        )
        report_fields = {
            "route": method,
            "table_existed": report.table_existed,
            "mode": report.mode,
        }
        return changes_df.select(
            *[lit(value).alias(name) for name, value in report_fields.items()], "*"
        )

    return DataFrame.union(
        *run_concurrently(
            spark, [partial(rebuild, "drop"), partial(rebuild, "setting")]
        )
    )


def lookup_batched_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup in batches of 10,000 agents, oldest first, so completed batches survive a failure.

    Returns one row per written batch, with its row count, running total, first and last agent, latest
    last-seen timestamp and bot count.
    """
    table = shop.new_scratch_table_name(spark)
    create_table(spark, table, LOOKUP_SCHEMA)
    batches = Batches.cut(
        worklist.filter_usable_agents(
            worklist.last_seen([shop.source(spark, data_dir)])
        )
    )
    batches.load(shop.rules(spark, data_dir), table)
    return batches.summary(refresh_and_read_table(spark, table))


def lookup_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a batched build after its first batch, then resume it without losing or duplicating agents.

    The second run derives its state from the table alone. Returns the lookup, with `loaded_by_run` set to 1 or 2.
    """
    settings = replace(
        _initial_run_settings(spark, shop.source_settings(data_dir)),
        ordered_batches=True,
    )
    rules = shop.rules(spark, data_dir)
    refresh_lookup(spark, settings, rules, stop_after=1)
    table = settings.destination
    first_run_files = list_data_files(spark, settings.destination)
    refresh_lookup(spark, settings, rules)
    first_run_df = read_data_files(spark, table, first_run_files)
    second_run_df = read_appended_rows(spark, table, first_run_files)
    return first_run_df.withColumn("loaded_by_run", lit(1)).union(
        second_run_df.withColumn("loaded_by_run", lit(2))
    )


def lookup_load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failed load with three journalled runs, injecting a parser error into the first run's last batch.

    Returns the journal: one row per run and batch, with its `status` and the lookup's row count and latest
    last-seen timestamp at that point.
    """
    settings = _initial_run_settings(spark, shop.source_settings(data_dir))
    rules = shop.rules(spark, data_dir)
    journal_table = f"{settings.destination}_journal"
    agents_df = worklist.filter_usable_agents(
        worklist.sightings([shop.source(spark, data_dir)])
    )
    last_agent = agents_df.agg(F.max(struct(LAST_SEEN, AGENT))[AGENT]).first()[0]
    with suppress(SparkRuntimeException):
        refresh_with_journal(
            spark, settings, _FailingParser(last_agent, rules), journal_table
        )
    for _ in range(2):
        refresh_with_journal(spark, settings, rules, journal_table)
    return refresh_and_read_table(spark, journal_table)


def lookup_scheduled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one refresh per scheduler trigger, in order, using the hits received before each trigger.

    Returns one row per agent in the final lookup, with the `run_at` that inserted it, its last-seen timestamp
    and its category. Agents missed because of late-arriving hits or clock skew are not included.
    """
    return _replay_refresh_history(spark, data_dir, WatermarkSettings())


def lookup_guarded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled refreshes with `GUARDED_WATERMARK`, to show which missed agents it would have loaded.

    Returns the same schema as `lookup_scheduled_history`.
    """
    return _replay_refresh_history(spark, data_dir, GUARDED_WATERMARK)


def lookup_from_parser_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a lookup from an external parser's raw responses instead of the parsing rules.

    Returns one cleaned row per response for a usable agent in the page hits; responses are not deduplicated.
    """
    table = shop.new_scratch_table_name(spark)
    append_parser_records(
        read_table(spark, data_dir, "parser_records"),
        shop.source(spark, data_dir),
        table,
    )
    return refresh_and_read_table(spark, table)


def agent_parse_community_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the agents with the bundled rules for real-world browsers and devices, so no rule table is needed.

    Returns one lookup row per usable agent in the page hits. An unmatched browser or OS defaults to 'Other'.
    """
    agents_df = worklist.filter_usable_agents(
        worklist.last_seen([shop.source(spark, data_dir)])
    )
    return to_lookup_rows(CommunityRules(spark).parse(agents_df))


@dataclass(frozen=True)
class _FailingParser:
    """Parser wrapper that fails the Spark task when it processes the given user agent."""

    agent: str | None
    parser: Parser

    def parse(self, agents_df: DataFrame) -> DataFrame:
        error_expr = when(
            col(AGENT) == self.agent, raise_error("rehearsed parser failure")
        )
        return self.parser.parse(agents_df.filter(error_expr.isNull()))


def _initial_run_settings(
    spark: SparkSession, *sources: SourceSettings
) -> RefreshSettings:
    """Return refresh settings for a lookup whose namespace doesn't exist yet."""
    return RefreshSettings(
        sources,
        unique_name("devicebook"),
        "agent_lookup",
        new_scratch_path(spark, "tables"),
    )


def _incremental_run_settings(table: str, source: SourceSettings) -> RefreshSettings:
    return RefreshSettings((source,), *table.split("."))


def _refresh_and_get_appended_rows(
    spark: SparkSession, data_dir: str, settings: RefreshSettings
) -> DataFrame:
    existing_files = list_data_files(spark, settings.destination)
    refresh_lookup(spark, settings, shop.rules(spark, data_dir))
    return read_appended_rows(spark, settings.destination, existing_files)


def _replay_refresh_history(
    spark: SparkSession, data_dir: str, watermark: WatermarkSettings
) -> DataFrame:
    hits_df, triggers_df = read_tables(spark, data_dir, "page_hits", "run_triggers")
    run_times = history.get_run_times(triggers_df)
    rules = shop.rules(spark, data_dir)
    lookup_df = history.replay_runs(
        hits_df, run_times, rules, shop.new_scratch_table_name(spark), watermark
    )
    return lookup_df.select(AGENT, "run_at", LAST_SEEN, "device_category")
