"""End-to-end scheduled job: append new hits, parse their new agents and republish metrics for affected dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    min_by,
    struct,
)
from pyspark.sql.types import StructType

from devicebook.analysis.hits import is_within_retry_window
from devicebook.functions.clock import instant, is_in_dates
from devicebook.lookup.entries import with_device_attributes
from devicebook.lookup.refresh import append_absent
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators.joins import Dimension
from devicebook.parsing.records import Parser
from devicebook.schema import AGENT, LAST_SEEN, LOOKUP_SCHEMA
from devicebook.sources.folders import temporary_copy
from devicebook.sources.tables import (
    create_table,
    refresh_and_read_table,
    get_property,
    ensure_partitioned_table,
    set_property,
)
from devicebook.sources.writing import WriteMode, replace_partitions, write_table

# Table property on the hits table that records the latest `run_at` to have started loading.
LATEST_RUN = "devicebook.latest_run"

_FIGURES = "run_at timestamp_ntz, partition_date date, device_category string, hits bigint, visitors bigint, new_hits bigint"


@dataclass(frozen=True)
class TrafficTables:
    """Names of the tables that hold all of the job's state.

    Attributes:
        hits: Deduplicated hits with the `run_at` that loaded them, partitioned by date.
        lookup: User-agent lookup table for those hits.
        figures: Current metrics per date and device category, partitioned by date.
        published: Append-only history of the metric rows published by every run.
    """

    hits: str
    lookup: str
    figures: str
    published: str

    @classmethod
    def within(cls, namespace: str) -> TrafficTables:
        return cls(
            *[
                f"{namespace}.{name}"
                for name in ("hits", "agent_lookup", "figures", "published")
            ]
        )

    def create(self, spark: SparkSession) -> None:
        """Create the lookup and metrics tables if missing. The hits table gets its schema from the first load."""
        create_table(spark, self.lookup, LOOKUP_SCHEMA)
        create_table(
            spark,
            self.figures,
            StructType.fromDDL(_FIGURES),
            partition_by=["partition_date"],
        )
        create_table(spark, self.published, StructType.fromDDL(_FIGURES))


def run_traffic_load(
    deliveries: DataFrame,
    run_at: datetime,
    parser: Parser,
    tables: TrafficTables,
    retry_window: timedelta | None = None,
) -> None:
    """Incrementally load the rows delivered since the previous run, creating any missing tables.

    Each step is idempotent and reads the previous step's persisted output. To recover from a failure
    at any step, rerun with the same `run_at` before starting the next run.
    If `retry_window` is set, deliveries are deduplicated only against stored hits within that lookback.
    """
    spark = deliveries.sparkSession
    tables.create(spark)
    is_current_run = col("run_at") == instant(run_at)
    if (
        not refresh_and_read_table(spark, tables.published)
        .filter(is_current_run)
        .isEmpty()
    ):
        return

    deliveries = deliveries.withColumn("run_at", instant(run_at))
    ensure_partitioned_table(spark, tables.hits, deliveries.schema, ["partition_date"])
    is_first_attempt = _record_run_attempt(spark, tables.hits, run_at)
    # Stage the deliveries: they are read several times and may be a small subset of a source that needs a full scan.
    with temporary_copy(deliveries, "deliveries") as staged_deliveries:
        affected_dates = _append_hits(staged_deliveries, tables.hits, retry_window)
    if not is_first_attempt:
        # An earlier attempt may have written to any partition. `run_at` can't prune files, so this is a full scan.
        current_run_hits = refresh_and_read_table(spark, tables.hits).filter(
            is_current_run
        )
        affected_dates = [
            row[0]
            for row in current_run_hits.select("partition_date").distinct().collect()
        ]
    if not affected_dates:
        return
    is_affected = is_in_dates("partition_date", affected_dates)
    affected_hits = refresh_and_read_table(spark, tables.hits).filter(is_affected)
    observed_agents = filter_usable_agents(affected_hits.filter(is_current_run)).select(
        AGENT, col("event_ts").alias(LAST_SEEN)
    )
    append_absent(observed_agents, parser, tables.lookup)
    replace_partitions(
        _compute_daily_metrics(
            affected_hits, refresh_and_read_table(spark, tables.lookup), run_at
        ),
        tables.figures,
    )
    # There are only a few rows per date. Written as one file, they appear atomically and mark the run as complete.
    metrics = refresh_and_read_table(spark, tables.figures).filter(
        is_affected & is_current_run
    )
    write_table(metrics.coalesce(1), tables.published, WriteMode.APPEND)


def _record_run_attempt(spark: SparkSession, table: str, run_at: datetime) -> bool:
    """Record the start of a run. Return True only if the table is guaranteed to have no hits from that run yet."""
    latest_run = get_property(spark, table, LATEST_RUN)
    if latest_run and run_at <= datetime.fromisoformat(latest_run):
        return False
    set_property(spark, table, LATEST_RUN, run_at.isoformat())
    return latest_run is not None


def _append_hits(
    deliveries: DataFrame, table: str, retry_window: timedelta | None
) -> list[date | None]:
    """Append hits not already in the table and return their partition dates, as observed during the write."""
    spark = deliveries.sparkSession
    observation = Observation()
    recent_hits = refresh_and_read_table(spark, table).filter(
        is_within_retry_window(deliveries, retry_window)
    )
    existing_ids = Dimension.keys_of(deliveries, "hit_id").matching(
        recent_hits.select("hit_id")
    )
    # Existing hits get a null `received_at`, which sorts first and so takes precedence over any retry.
    candidates = deliveries.unionByName(existing_ids, allowMissingColumns=True)
    first_delivery = min_by(struct(*deliveries.columns), struct("received_at")).alias(
        "first"
    )
    new_hits = (
        candidates.groupBy("hit_id")
        .agg(first_delivery)
        .select("first.*")
        .filter(isnotnull("received_at"))
    )
    # Wrap the date in a struct so that `collect_set` keeps a null partition date.
    new_hits = new_hits.observe(
        observation, collect_set(struct("partition_date")).alias("days")
    )
    rows_written = write_table(
        new_hits, table, WriteMode.APPEND, partition_by=["partition_date"]
    )
    return [row[0] for row in observation.get["days"]] if rows_written else []


def _compute_daily_metrics(
    hits: DataFrame, lookup: DataFrame, run_at: datetime
) -> DataFrame:
    enriched = with_device_attributes(
        hits.select("partition_date", "visitor_id", "run_at", AGENT),
        lookup,
        "device_category",
    )
    metrics = enriched.groupBy("partition_date", "device_category").agg(
        count("*").alias("hits"),
        count_distinct("visitor_id").alias("visitors"),
        count_if(col("run_at") == instant(run_at)).alias("new_hits"),
    )
    return metrics.withColumn("run_at", instant(run_at))
