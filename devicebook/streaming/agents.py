"""Streaming jobs that maintain user agent tables from page hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from devicebook.lookup.worklist import (
    find_missing_agents,
    get_stored_agents,
    filter_usable_agents,
)
from devicebook.operators.joins import Dimension, find_missing_keys
from devicebook.parsing.records import Parser, to_lookup_rows
from devicebook.schema import AGENT, LAST_SEEN, LOOKUP_SCHEMA
from devicebook.sources.tables import create_table, refresh_and_read_table
from devicebook.sources.writing import WriteMode, write_table
from devicebook.streaming.runner import StreamSettings, cached
from devicebook.streaming.upserts import COMPACTION_INTERVAL, UpsertTable

ALERT_HIT_THRESHOLD = 10


def append_new_agents(
    hits: DataFrame, parser: Parser, table: str, run: StreamSettings
) -> StreamingQuery:
    """Append each user agent to the lookup table in the micro-batch where it first appears.

    The lookup is the only state, so replaying a micro-batch is idempotent. Stream progress is used instead of
    a watermark, so late hits are not missed. For a small batch, only the lookup keys that match the batch
    are shuffled.
    """
    create_table(hits.sparkSession, table, LOOKUP_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.groupBy(AGENT).agg(F.max(LAST_SEEN).alias(LAST_SEEN))
        ) as agents_df:
            existing_df = Dimension.keys_of(agents_df, AGENT).matching(
                refresh_and_read_table(batch_df.sparkSession, table)
            )
            write_table(
                to_lookup_rows(
                    parser.parse(find_missing_agents(agents_df, existing_df))
                ),
                table,
                WriteMode.APPEND,
            )

    return run.start(
        filter_usable_agents(hits).select(AGENT, col("event_ts").alias(LAST_SEEN)),
        process_batch,
    )


def track_sightings(hits: DataFrame, table: str, run: StreamSettings) -> StreamingQuery:
    """Maintain each user agent's first and last seen timestamps and row count. Late hits are never dropped.

    The state store holds one row per agent, and each micro-batch writes only the agents it updates.
    """
    agent_stats_df = (
        filter_usable_agents(hits)
        .groupBy(AGENT)
        .agg(
            F.min("event_ts").alias("first_seen_timestamp"),
            F.max("event_ts").alias(LAST_SEEN),
            F.max("received_at").alias("last_received"),
            count("*").alias("hit_rows"),
        )
    )
    target = UpsertTable(table, agent_stats_df.schema, (AGENT,))
    target.create(hits.sparkSession)
    return run.start(agent_stats_df, target.upsert, output_mode="update")


def alert_on_unknown_agents(
    hits: DataFrame,
    lookup: DataFrame,
    table: str,
    run: StreamSettings,
    least_hits: int = ALERT_HIT_THRESHOLD,
    compact_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Append one alert for each user agent missing from the lookup, once it reaches `least_hits` distinct hits.

    Hit IDs of agents below the threshold are stored in `<table>_pending`, so the state holds fewer than
    `least_hits` rows per unknown agent, regardless of traffic. Each micro-batch processes state only for
    its own agents. Every `compact_every` batches, compaction removes the state of already alerted agents.
    """
    pending_table = f"{table}_pending"
    create_table(
        hits.sparkSession,
        table,
        StructType().add(AGENT, "string").add("hits_at_alert", "long"),
    )
    create_table(
        hits.sparkSession,
        pending_table,
        StructType().add(AGENT, "string").add("hit_id", "long"),
    )
    known_agents = Dimension.stored(get_stored_agents(lookup), AGENT, "known_agents")

    def count_and_alert(unknown_df: DataFrame) -> None:
        spark = unknown_df.sparkSession
        batch_agents = Dimension.keys_of(unknown_df, AGENT)
        pending_df = batch_agents.matching(refresh_and_read_table(spark, pending_table))
        counts_df = (
            unknown_df.unionByName(pending_df)
            .groupBy(AGENT)
            .agg(count_distinct("hit_id").alias("hits_at_alert"))
        )
        candidates_df = counts_df.filter(col("hits_at_alert") >= least_hits)
        write_table(
            find_missing_keys(
                candidates_df,
                batch_agents.matching(refresh_and_read_table(spark, table)),
                [AGENT],
            ),
            table,
            WriteMode.APPEND,
        )
        # Write alerts first. If the job fails here, the retry skips alerted agents and stores the remaining hits.
        alerted_agents = batch_agents.narrowed(
            batch_agents.matching(refresh_and_read_table(spark, table).select(AGENT))
        )
        new_pending_df = find_missing_keys(
            alerted_agents.join(unknown_df, "left_anti"), pending_df, [AGENT, "hit_id"]
        )
        write_table(new_pending_df, pending_table, WriteMode.APPEND)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            known_agents.join_batch(batch_df, "left_anti").distinct()
        ) as unknown_df:
            count_and_alert(unknown_df)
        if batch_id and batch_id % compact_every == 0:
            pending_df, alerts_df = (
                refresh_and_read_table(batch_df.sparkSession, name)
                for name in (pending_table, table)
            )
            write_table(
                pending_df.join(alerts_df, AGENT, "left_anti"),
                pending_table,
                WriteMode.TRUNCATE,
            )

    return run.start(filter_usable_agents(hits).select(AGENT, "hit_id"), process_batch)
