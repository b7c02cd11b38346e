"""Streaming jobs that process all available input from a table and return the output they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.plans import shop
from devicebook.sources.datasets import read_table, stream_table
from devicebook.sources.scratch import new_scratch_path
from devicebook.sources.tables import (
    refresh_and_read_table,
    list_data_files,
    read_appended_rows,
)
from devicebook.streaming import agents, staged, traffic
from devicebook.streaming.runner import StreamSettings


def _new_run(spark: SparkSession) -> StreamSettings:
    return StreamSettings(new_scratch_path(spark, "stream"))


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lookup from a stream of hits, without waiting for a scheduled run or missing late-arriving hits.

    Returns the appended rows: one per new user agent, with its latest event time in the micro-batch where it
    first appeared.
    """
    hits_stream = stream_table(spark, data_dir, "page_hits")
    table = shop.copy_lookup_to_scratch(spark, data_dir)
    existing_files = list_data_files(spark, table)
    agents.append_new_agents(
        hits_stream, shop.rules(spark, data_dir), table, _new_run(spark)
    ).awaitTermination()
    return read_appended_rows(spark, table, existing_files)


def stream_last_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user agent's first-seen and last-seen timestamps, which the append-only lookup can't track.

    Returns one row per non-blank user agent, including its last received time and hit row count.
    """
    hits_stream = stream_table(spark, data_dir, "page_hits")
    table = shop.new_scratch_table_name(spark, "sightings")
    agents.track_sightings(hits_stream, table, _new_run(spark)).awaitTermination()
    return refresh_and_read_table(spark, table)


def stream_unknown_agent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as a user agent missing from the lookup reaches ten hits.

    Returns one row per such user agent, with its distinct hit count at the time of the alert.
    """
    hits_stream = stream_table(spark, data_dir, "page_hits")
    table = shop.new_scratch_table_name(spark, "alerts")
    lookup_df = read_table(spark, data_dir, "agent_lookup")
    agents.alert_on_unknown_agents(
        hits_stream, lookup_df, table, _new_run(spark)
    ).awaitTermination()
    return refresh_and_read_table(spark, table)


def stream_hits_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming hits with device attributes, writing each delivery exactly once.

    Returns one row per `hit_id` and `received_at`, so exact duplicates are dropped and retries are kept.
    """
    hits_stream = stream_table(spark, data_dir, "page_hits")
    table = shop.new_scratch_table_name(spark, "enriched_hits")
    lookup_df = read_table(spark, data_dir, "agent_lookup")
    traffic.enrich_hits(
        hits_stream, lookup_df, table, _new_run(spark)
    ).awaitTermination()
    return refresh_and_read_table(spark, table).drop("received_day")


def stream_device_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly traffic counts per device category by event time, for a live dashboard.

    Returns one row per hour and category with total and bot row counts. A row is counted only if it is received
    between one hour before and one day after its event time.
    """
    hits_stream = stream_table(spark, data_dir, "page_hits")
    table = shop.new_scratch_table_name(spark, "hourly_counts")
    lookup_df = read_table(spark, data_dir, "agent_lookup")
    traffic.count_devices_hourly(
        hits_stream, lookup_df, table, _new_run(spark)
    ).awaitTermination()
    return refresh_and_read_table(spark, table)


def stream_staged_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged CSV files into a new table as they arrive, deduplicating redelivered files by content.

    Malformed files go to a rejects table. Returns the loaded records.
    """
    files_stream = stream_table(spark, data_dir, "staged_files")
    table = shop.new_scratch_table_name(spark)
    staged.load_staged_files(
        files_stream, table, f"{table}_rejects", _new_run(spark)
    ).awaitTermination()
    return refresh_and_read_table(spark, table).drop("digest")
