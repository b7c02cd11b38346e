"""Test that streaming output is consistent across micro-batch boundaries, failures and restarts."""

import random
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from devicebook.plans import shop, streams, streams_sql
from devicebook.plans.shared_sql import NOT_IN_LOOKUP, last_seen, lookup_rows, parsed
from devicebook.sources.datasets import read_table, stream_table
from devicebook.sources.tables import (
    refresh_and_read_table,
    list_data_files,
    read_appended_rows,
)
from devicebook.streaming import agents, staged, traffic
from devicebook.streaming.runner import StreamSettings
from devicebook.streaming.upserts import UpsertTable
from tests import made_up, plain_csv
from tests.support import to_multiset, is_usable, read_input_rows, run_duckdb_sql


@dataclass(frozen=True)
class InterruptedRun(StreamSettings):
    """Fail after the second micro-batch writes its output, but before it is committed to the checkpoint."""

    def start(self, stream_df, process_batch, output_mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("interrupted")

        return super().start(stream_df, process_then_fail, output_mode)


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path):
    """Stream a table's rows in random order as four files, restarting after a failure and after a clean stop."""

    def run_with_restarts(table_name, start_query):
        rows = read_input_rows(awkward_dir, table_name)
        random.Random(0).shuffle(rows)
        checkpoint = str(tmp_path / "checkpoint")

        def write_and_stream_chunks(*chunk_ids):
            for chunk_id in chunk_ids:
                made_up.write_parquet_file(
                    tmp_path / f"{table_name}.parquet" / f"{chunk_id}.parquet",
                    table_name,
                    rows[chunk_id::4],
                )
            return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

        with pytest.raises(StreamingQueryException, match="interrupted"):
            start_query(
                write_and_stream_chunks(0, 1, 2), InterruptedRun(checkpoint)
            ).awaitTermination()
        start_query(
            write_and_stream_chunks(), StreamSettings(checkpoint)
        ).awaitTermination()
        start_query(
            write_and_stream_chunks(3), StreamSettings(checkpoint)
        ).awaitTermination()

    return run_with_restarts


def check_appended_agents(rows, data_dir):
    timestamps_by_agent = defaultdict(set)
    for row in read_input_rows(data_dir, "page_hits"):
        timestamps_by_agent[row["user_agent"]].add(row["event_ts"])
    _, expected = run_duckdb_sql(
        data_dir, lookup_rows(parsed(last_seen(NOT_IN_LOOKUP)))
    )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        row[:-1] for row in expected
    )
    assert all(
        row.last_seen_timestamp in timestamps_by_agent[row.user_agent] for row in rows
    )


def check_alerts(alerts, data_dir):
    known_agents = {
        row["user_agent"] for row in read_input_rows(data_dir, "agent_lookup")
    }
    hit_ids_by_agent = defaultdict(set)
    for row in read_input_rows(data_dir, "page_hits"):
        if is_usable(row["user_agent"]) and row["user_agent"] not in known_agents:
            hit_ids_by_agent[row["user_agent"]].add(row["hit_id"])
    assert sorted(agent for agent, _ in alerts) == sorted(
        agent for agent, hit_ids in hit_ids_by_agent.items() if len(hit_ids) >= 10
    )
    assert all(
        10 <= hit_count <= len(hit_ids_by_agent[agent]) for agent, hit_count in alerts
    )


def read_staged_rows(data_dir):
    distinct_contents = {
        file["content"] for file in read_input_rows(data_dir, "staged_files")
    }
    return to_multiset(
        row
        for content in distinct_contents
        for row in plain_csv.parse_accepted_rows(content)
    )


def test_new_agents_are_appended_once(spark, data_dir):
    check_appended_agents(
        streams.stream_lookup_refresh(spark, data_dir).collect(), data_dir
    )


def test_unknown_agents_raise_one_alert(spark, data_dir):
    check_alerts(
        streams.stream_unknown_agent_alerts(spark, data_dir).collect(), data_dir
    )


def test_duplicate_files_are_loaded_once(spark, data_dir):
    assert to_multiset(
        streams.stream_staged_csv_load(spark, data_dir)
    ) == read_staged_rows(data_dir)


def test_lookup_stream_resumes_from_checkpoint(spark, awkward_dir, run_in_pieces):
    table = shop.copy_lookup_to_scratch(spark, awkward_dir)
    rules = shop.rules(spark, awkward_dir)
    existing_files = list_data_files(spark, table)
    run_in_pieces(
        "page_hits",
        lambda hits_df, settings: agents.append_new_agents(
            hits_df, rules, table, settings
        ),
    )
    appended_rows = read_appended_rows(spark, table, existing_files).collect()
    check_appended_agents(appended_rows, awkward_dir)
    assert to_multiset(refresh_and_read_table(spark, table)) == to_multiset(
        appended_rows
    ) + to_multiset(read_table(spark, awkward_dir, "agent_lookup"))


def test_running_stream_processes_files_as_they_arrive(
    spark, awkward_dir, table, tmp_path
):
    def publish_hit_file(agent):
        made_up.write_parquet_file(
            tmp_path / "next.parquet", "page_hits", [made_up.hit(1, agent, None)]
        )
        (tmp_path / "next.parquet").rename(
            tmp_path / "page_hits.parquet" / f"{agent}.parquet"
        )

    (tmp_path / "page_hits.parquet").mkdir()
    hits_df = stream_table(spark, str(tmp_path), "page_hits")
    settings = StreamSettings(str(tmp_path / "progress"), "1 second")
    query = agents.append_new_agents(
        hits_df, shop.rules(spark, awkward_dir), table, settings
    )
    try:
        for expected_count, agent in enumerate(("Wren", "Lark"), start=1):
            publish_hit_file(agent)
            # The first call may return after a trigger that listed files just before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert refresh_and_read_table(spark, table).count() == expected_count
    finally:
        query.stop()


def test_last_seen_stream_resumes_from_checkpoint(
    spark, awkward_dir, table, run_in_pieces
):
    run_in_pieces(
        "page_hits",
        lambda hits_df, settings: agents.track_sightings(hits_df, table, settings),
    )
    assert to_multiset(refresh_and_read_table(spark, table)) == to_multiset(
        run_duckdb_sql(awkward_dir, streams_sql.STREAM_LAST_SEEN_UPSERT)[1]
    )


@pytest.mark.parametrize(
    ("stream", "statement"),
    [
        pytest.param(traffic.enrich_hits, streams_sql.STREAM_HITS_ENRICH, id="enrich"),
        pytest.param(
            traffic.count_devices_hourly,
            streams_sql.STREAM_DEVICE_COUNTS_HOURLY,
            id="hourly",
        ),
    ],
)
def test_traffic_streams_resume_from_checkpoint(
    spark, awkward_dir, table, run_in_pieces, stream, statement
):
    lookup_df = read_table(spark, awkward_dir, "agent_lookup")
    run_in_pieces(
        "page_hits",
        lambda hits_df, settings: stream(hits_df, lookup_df, table, settings),
    )
    columns, expected_rows = run_duckdb_sql(awkward_dir, statement)
    assert to_multiset(
        refresh_and_read_table(spark, table).select(columns)
    ) == to_multiset(expected_rows)


def test_hits_in_unregistered_partitions_are_not_duplicated_after_crash(
    spark, awkward_dir, table, tmp_path
):
    hits_df = stream_table(spark, awkward_dir, "page_hits")
    lookup_df = read_table(spark, awkward_dir, "agent_lookup")
    traffic.enrich_hits(
        hits_df, lookup_df, table, StreamSettings(str(tmp_path / "first"))
    ).awaitTermination()
    expected_count = refresh_and_read_table(spark, table).count()
    location = Path(
        urlparse(refresh_and_read_table(spark, table).inputFiles()[0]).path
    ).parents[1]
    table_ddl = f"({refresh_and_read_table(spark, table).schema.toDDL()}) USING parquet PARTITIONED BY (received_day)"
    spark.sql(f"CREATE TABLE {table}_behind {table_ddl} LOCATION '{location}'")
    assert refresh_and_read_table(spark, f"{table}_behind").isEmpty()

    traffic.enrich_hits(
        hits_df, lookup_df, f"{table}_behind", StreamSettings(str(tmp_path / "again"))
    ).awaitTermination()
    assert refresh_and_read_table(spark, f"{table}_behind").count() == expected_count


def test_alert_stream_resumes_from_checkpoint(spark, awkward_dir, table, run_in_pieces):
    lookup_df = read_table(spark, awkward_dir, "agent_lookup")
    start_alert_stream = partial(agents.alert_on_unknown_agents, compact_every=1)
    run_in_pieces(
        "page_hits",
        lambda hits_df, settings: start_alert_stream(
            hits_df, lookup_df, table, settings
        ),
    )
    alerts = refresh_and_read_table(spark, table).collect()
    assert alerts
    check_alerts(alerts, awkward_dir)
    assert (
        max(
            to_multiset(
                refresh_and_read_table(spark, f"{table}_pending").select("user_agent")
            ).values()
        )
        < 10
    )
    assert (
        refresh_and_read_table(spark, f"{table}_pending")
        .join(refresh_and_read_table(spark, table), "user_agent")
        .isEmpty()
    )


def test_staged_file_stream_resumes_from_checkpoint(
    spark, awkward_dir, table, run_in_pieces
):
    rejects_table = f"{table}_rejects"
    run_in_pieces(
        "staged_files",
        lambda files_df, settings: staged.load_staged_files(
            files_df, table, rejects_table, settings
        ),
    )
    files = read_input_rows(awkward_dir, "staged_files")
    validation_results = [
        (file["file_id"], plain_csv.verdict(file["content"])[0]) for file in files
    ]
    assert to_multiset(
        refresh_and_read_table(spark, table).drop("digest")
    ) == read_staged_rows(awkward_dir)
    expected_rejects = [
        (file_id, status)
        for file_id, status in validation_results
        if status not in ("ok", "empty")
    ]
    assert to_multiset(
        refresh_and_read_table(spark, rejects_table).select("file_id", "reason")
    ) == to_multiset(expected_rejects)


def test_compaction_drops_only_superseded_versions(spark, table):
    def make_updates(batch_id):
        return spark.sql(
            f"VALUES (-1, {batch_id}), ({batch_id}, 0) AS change(key, value)"
        )

    target = UpsertTable(table, make_updates(0).schema, ("key",), compact_every=2)
    target.create(spark)
    for batch_id in (0, 1, 2, 2, 3, 4):
        target.upsert(make_updates(batch_id), batch_id)
        assert to_multiset(refresh_and_read_table(spark, table)) == to_multiset(
            [(-1, batch_id), *((key, 0) for key in range(batch_id + 1))]
        )
    assert refresh_and_read_table(spark, target.changes).count() == 7
