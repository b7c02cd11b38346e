"""Streaming jobs that join page hits to a lookup table that is static while they run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from devicebook.functions.clock import HOUR, instant, tumbling_window_start
from devicebook.lookup.entries import build_entry_dimension, fill_missing_attributes
from devicebook.operators.joins import find_missing_keys
from devicebook.schema import AGENT
from devicebook.sources.tables import refresh_and_read_table, ensure_partitioned_table
from devicebook.sources.writing import WriteMode, write_table
from devicebook.streaming.runner import StreamSettings, cached
from devicebook.streaming.upserts import UpsertTable

ALLOWED_LATENESS = timedelta(hours=24)
ALLOWED_CLOCK_SKEW = timedelta(hours=1)

_ENRICHED_SCHEMA = (
    "hit_id bigint, received_at timestamp_ntz, is_known boolean, device_browser string, device_os string, "
    "device_category string, is_bot boolean, received_day date"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, device_category string, hit_rows bigint, bot_rows bigint"
)


def enrich_hits(
    hits: DataFrame, lookup: DataFrame, table: str, run: StreamSettings
) -> StreamingQuery:
    """Deduplicate hits, add device attributes, and append them to a table partitioned by `received_day`.

    Duplicates can arrive arbitrarily late, so deduplicating in the state store would need unbounded state.
    A duplicate has the same `received_at` as its original, so each micro-batch is instead checked against
    only the matching time range of the output. This also makes replaying a micro-batch idempotent.
    """
    ensure_partitioned_table(
        hits.sparkSession, table, StructType.fromDDL(_ENRICHED_SCHEMA), ["received_day"]
    )
    device_dim = build_entry_dimension(
        lookup, "device_browser", "device_os", "device_category", "is_bot", reused=True
    )
    dedup_keys = ["hit_id", "received_at"]

    def append_new_hits(batch_df: DataFrame) -> None:
        days, min_ts, max_ts = batch_df.agg(
            collect_set("received_day"), F.min("received_at"), F.max("received_at")
        ).first()
        if not days:
            return
        range_filter = col("received_day").isin(days) & col("received_at").between(
            instant(min_ts), instant(max_ts)
        )
        new_hits_df = find_missing_keys(
            batch_df,
            refresh_and_read_table(batch_df.sparkSession, table).filter(range_filter),
            dedup_keys,
        )
        enriched_df = fill_missing_attributes(
            device_dim.join_batch(new_hits_df, keys_like=batch_df)
        ).drop(AGENT)
        write_table(enriched_df, table, WriteMode.APPEND, partition_by=["received_day"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            append_new_hits(batch_df)

    return run.start(
        hits.select(
            *dedup_keys, AGENT, col("received_at").cast("date").alias("received_day")
        ),
        process_batch,
    )


def count_devices_hourly(
    hits: DataFrame, lookup: DataFrame, table: str, run: StreamSettings
) -> StreamingQuery:
    """Maintain total and bot row counts per event-time hour and device category.

    Lateness and clock skew are measured against each row's own arrival time. An event-time watermark would make
    the counts depend on processing order, and one far-future timestamp would cause all other rows to be dropped.
    """
    keys = ("hour_start", "device_category")
    target = UpsertTable(table, StructType.fromDDL(_HOURLY_SCHEMA), keys)
    target.create(hits.sparkSession)
    device_dim = build_entry_dimension(lookup, "device_category", "is_bot", reused=True)

    def update_totals(counts_df: DataFrame, batch_id: int) -> None:
        enriched_df = fill_missing_attributes(device_dim.join_batch(counts_df))
        increments_df = enriched_df.selectExpr(
            *keys,
            "count AS hit_rows",
            "if(is_bot, count, 0) AS bot_rows",
            "true AS changed",
        )
        totals_df = (
            increments_df.unionByName(
                target.before(counts_df.sparkSession, batch_id),
                allowMissingColumns=True,
            )
            .groupBy(*keys)
            .agg(
                *[F.sum(name).alias(name) for name in ("hit_rows", "bot_rows")],
                F.max("changed").alias("changed"),
            )
        )
        target.upsert(totals_df.filter("changed").drop("changed"), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy("hour_start", AGENT).count()) as counts_df:
            update_totals(counts_df, batch_id)

    event_time_offset = col("event_ts") - col("received_at")
    on_time_df = hits.filter(
        event_time_offset.between(lit(-ALLOWED_LATENESS), lit(ALLOWED_CLOCK_SKEW))
    )
    return run.start(
        on_time_df.select(
            tumbling_window_start("event_ts", HOUR).alias("hour_start"), AGENT
        ),
        process_batch,
    )
