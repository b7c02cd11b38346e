"""Table loading jobs: write modes, CSV staging, source table ingestion and parameterized SQL."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from devicebook.analysis import enrichment
from devicebook.analysis.daily_figures import TrafficTables, run_traffic_load
from devicebook.functions.clock import instant
from devicebook.lookup import staged
from devicebook.lookup.history import get_run_times
from devicebook.lookup.refresh import append_absent
from devicebook.lookup.worklist import last_seen, filter_usable_agents
from devicebook.plans import shop
from devicebook.schema import AGENT, ATTRIBUTES, LAST_SEEN
from devicebook.session import run_concurrently
from devicebook.sources.csv_files import upload_via_csv
from devicebook.sources.datasets import read_table, read_tables
from devicebook.sources.scratch import materialize, new_scratch_path
from devicebook.sources.sql import run_query, temp_view
from devicebook.sources.tables import (
    create_table,
    refresh_and_read_table,
    scratch_namespace,
)
from devicebook.sources.writing import TableNotEmptyError, WriteMode, write_table

_DELIVERY = ("hit_id", "received_at", "partition_date")

TRAFFIC_OF_ONE_SYSTEM = """
WITH agent_days AS (
    SELECT IDENTIFIER(:partition_field) AS partition_date, IDENTIFIER(:agent_field) AS agent,
           count(*) AS hit_rows, max(event_ts) AS last_seen_timestamp
    FROM IDENTIFIER(:source)
    GROUP BY ALL
)
SELECT partition_date, sum(hit_rows) AS hit_rows, count(*) AS agents,
       max(last_seen_timestamp) AS last_seen_timestamp
FROM agent_days
JOIN (SELECT DISTINCT user_agent AS agent FROM IDENTIFIER(:lookup) WHERE device_os = :system) USING (agent)
GROUP BY partition_date
"""


def lookup_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source's user agents into a missing, an empty and a populated table using each write mode.

    Returns one row per `mode` and `state`, with the outcome ('written' or 'refused') and the table's resulting
    row count, distinct agent count and latest last-seen timestamp.
    """
    incoming_df = materialize(
        filter_usable_agents(last_seen([shop.source(spark, data_dir)])), "load"
    )
    existing_df = read_table(spark, data_dir, "agent_lookup").select(
        *incoming_df.columns
    )

    def run_write_case(mode: WriteMode, table_state: str) -> DataFrame:
        table = shop.new_scratch_table_name(spark, "agents")
        if table_state == "empty":
            create_table(spark, table, incoming_df.schema)
        elif table_state == "filled":
            write_table(existing_df, table)
        try:
            write_table(incoming_df, table, mode)
            outcome = "written"
        except TableNotEmptyError:
            outcome = "refused"
        return refresh_and_read_table(spark, table).agg(
            lit(mode.value).alias("mode"),
            lit(table_state).alias("state"),
            lit(outcome).alias("outcome"),
            count("*").alias("rows_after"),
            count_distinct(AGENT).alias("agents_after"),
            F.max(LAST_SEEN).alias("newest_seen"),
        )

    tasks = [
        partial(run_write_case, mode, state)
        for mode in WriteMode
        for state in ("missing", "empty", "filled")
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def lookup_csv_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lookup into a new table via CSV files in a staging directory.

    Returns the new table. All values are preserved, except that CSV can't distinguish empty strings from nulls.
    """
    table = shop.new_scratch_table_name(spark)
    upload_via_csv(
        read_table(spark, data_dir, "agent_lookup"),
        new_scratch_path(spark, "staging"),
        table,
    )
    return refresh_and_read_table(spark, table)


def staged_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged CSV files from other sites to the lookup, accepting or rejecting each file as a whole.

    Malformed files go to a rejects table. Returns the full lookup; records are not deduplicated.
    """
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    staged.append_files(
        read_table(spark, data_dir, "staged_files"), table, f"{table}_rejects"
    )
    return refresh_and_read_table(spark, table)


def staged_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file against the lookup schema before loading, and quarantine invalid files.

    Returns one row per file, with its `status` (bad_quoting, empty, bad_field_count, bad_value or ok), its
    `records` and `bad_records` counts, and `copy_of`, the earlier file it duplicates, if any.
    """
    return staged.validate_files(
        read_table(spark, data_dir, "staged_files"),
        shop.new_scratch_table_name(spark, "rejected_files"),
    )


def staged_csv_detect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the column types that schema inference would assign to the staged files.

    Returns one row per file and column, with the non-empty value count and the narrowest type that fits all
    values: boolean, integer, float, timestamp or string. This shows where version strings would be read as
    numbers. Files with inconsistent field counts are omitted.
    """
    return staged.detect_types(read_table(spark, data_dir, "staged_files"))


def sql_query_with_settings(
    spark: SparkSession, data_dir: str, system: str = "Ardroid"
) -> DataFrame:
    """Query one operating system's daily traffic, with the tables, columns and filter value as SQL parameters.

    Returns one row per partition, with the row count, distinct agent count and latest event time of the hits
    that the lookup maps to that operating system.
    """
    hits_df, lookup_df = read_tables(spark, data_dir, "page_hits", "agent_lookup")
    with temp_view(hits_df) as source_view, temp_view(lookup_df) as lookup_view:
        tables = {"source": source_view, "lookup": lookup_view}
        fields = {"agent_field": AGENT, "partition_field": "partition_date"}
        return run_query(
            spark,
            TRAFFIC_OF_ONE_SYSTEM,
            names=tables | fields,
            values={"system": system},
        )


def hits_validate_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date-partitioned source table, excluding duplicates and rows that would corrupt a watermark.

    Rows that aren't 'ok' are quarantined as repeat, no_agent, no_time, clock_ahead or clock_behind. Returns
    row and distinct agent counts per partition and `status`, read back from both tables.
    """
    table = shop.new_scratch_table_name(spark, "page_hits")
    quarantine_table = f"{table}_quarantine"
    enrichment.load_hits(
        read_table(spark, data_dir, "page_hits"), table, quarantine_table
    )
    return enrichment.summarize_load(
        refresh_and_read_table(spark, table),
        refresh_and_read_table(spark, quarantine_table),
    )


def hits_enrich_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned table of hits enriched with device attributes, so reports can skip the lookup join.

    Returns the enriched table. `is_known` indicates whether the agent is in the lookup; missing attributes
    default to 'Unknown' or false.
    """
    table = shop.new_scratch_table_name(spark, "enriched_hits")
    hits_df, lookup_df = read_tables(spark, data_dir, "page_hits", "agent_lookup")
    enrichment.write_enriched_hits(hits_df.select(*_DELIVERY, AGENT), lookup_df, table)
    return refresh_and_read_table(spark, table).select(
        *_DELIVERY, "is_known", *ATTRIBUTES
    )


def hits_repair_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the hits, append missing agents to the lookup, then backfill the previously unmatched rows.

    Returns one row per partition and device category of the repaired table, with counts of total rows, repaired
    rows and distinct repaired agents.
    """
    hits_df = read_table(spark, data_dir, "page_hits")
    lookup_table = shop.copy_lookup_to_scratch(spark, data_dir)
    table = shop.new_scratch_table_name(spark, "enriched_hits")
    enrichment.write_enriched_hits(
        hits_df.select(*_DELIVERY, AGENT),
        refresh_and_read_table(spark, lookup_table),
        table,
    )
    append_absent(
        filter_usable_agents(shop.source(spark, data_dir).sightings()),
        shop.rules(spark, data_dir),
        lookup_table,
    )
    enrichment.repair_enriched_hits(refresh_and_read_table(spark, lookup_table), table)
    repaired_agent = when(col("is_known"), col("missed_agent"))
    grouped_hits = refresh_and_read_table(spark, table).groupBy(
        "partition_date", "device_category"
    )
    return grouped_hits.agg(
        count("*").alias("hit_rows"),
        count(repaired_agent).alias("repaired_rows"),
        count_distinct(repaired_agent).alias("repaired_agents"),
    )


def traffic_scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per scheduler trigger: load new hits, parse new agents and republish affected days.

    Returns all published rows: one per `run_at`, day and device category, with the cumulative hit and visitor
    counts and that run's `new_hits`.
    """
    hits_df, triggers_df = read_tables(spark, data_dir, "page_hits", "run_triggers")
    tables = TrafficTables.within(scratch_namespace(spark))
    rules = shop.rules(spark, data_dir)
    pending_df = hits_df
    tables.create(spark)
    for run_at in get_run_times(triggers_df):
        has_arrived = col("received_at") < instant(run_at)
        run_traffic_load(pending_df.filter(has_arrived), run_at, rules, tables)
        pending_df = hits_df.filter(~has_arrived)
    return refresh_and_read_table(spark, tables.published)


def actions_enrich_parse_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich shop actions with browser, OS and device category, parsing any agents missing from the lookup.

    Returns one row per input row. `origin` is 'lookup', 'parsed' if the parsing rules were used, or 'none' if
    the action has no agent.
    """
    actions_df, lookup_df = read_tables(
        spark, data_dir, "tracked_actions", "agent_lookup"
    )
    return enrichment.action_devices(actions_df, lookup_df, shop.rules(spark, data_dir))
