"""Tests for the number of rows that jobs scan and shuffle when the lookup is too large to broadcast."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

import pytest

from devicebook.operators.joins import Dimension
from devicebook.plans import estimates, loading, shop, streams, traffic
from devicebook.session import BROADCAST_BYTES
from devicebook.sources.datasets import read_table, stream_table
from devicebook.sources.tables import refresh_and_read_table
from devicebook.streaming import agents, staged
from devicebook.streaming.runner import StreamSettings
from devicebook.streaming.traffic import enrich_hits
from tests import made_up
from tests.made_up import entry, hit
from tests.support import (
    simulate_large_partitions,
    simulate_large_tables,
    recorded_tasks,
    session_settings,
)

NOON = datetime(2025, 1, 10, 12)
HITS, STORED = 12_000, 5_000


@dataclass(frozen=True)
class RecordedRun(StreamSettings):
    """Stream settings that record the tasks of each micro-batch, excluding one-time stream startup tasks."""

    tasks: list = field(default_factory=list)

    def start(self, stream_df, batch_handler, output_mode="append"):
        def process_and_record_batch(batch_df, batch_id):
            with recorded_tasks(stream_df.sparkSession) as tasks:
                batch_handler(batch_df, batch_id)
            self.tasks.extend(tasks)

        return super().start(stream_df, process_and_record_batch, output_mode)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    hits = [hit(i, f"agent {i % 50}", NOON + timedelta(minutes=i)) for i in range(HITS)]
    lookup_rows = [entry(f"agent {i}", NOON) for i in range(40)]
    return made_up.write_input_tables(
        tmp_path_factory.mktemp("busy"), page_hits=hits, agent_lookup=lookup_rows
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.hits_enrich_devices,
        streams.stream_hits_enrich,
        traffic.device_share_daily,
        estimates.approx_arrival_delay,
    ],
)
def test_hits_are_scanned_once(spark, busy_dir, job):
    with simulate_large_tables(spark), recorded_tasks(spark) as tasks:
        result_df = job(spark, busy_dir)
        if any("page_hits" in file for file in result_df.inputFiles()):
            result_df.collect()
    assert HITS <= sum(task.scanned for task in tasks) < 1.1 * HITS


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_single_scan_join_distributes_skewed_duplicate_rows(spark, hot_key):
    fact_df = spark.range(400_000, numPartitions=16).selectExpr(
        f"if(id % 1000 > 0, {hot_key}, id) AS key"
    )
    with simulate_large_tables(spark), simulate_large_partitions(
        spark, task_bytes=4_000
    ):
        dimension = Dimension.measured(spark.range(1_000).toDF("key").distinct(), "key")
        with recorded_tasks(spark) as tasks:
            assert dimension.join_scanned(fact_df).count() == 400_000
    assert sum(task.scanned for task in tasks) < 410_000
    assert 0 < max(task.received for task in tasks) < 100_000


@pytest.mark.parametrize("stream", ["lookup", "alerts", "enrich", "files"])
def test_small_micro_batch_shuffles_few_rows_with_large_state(
    spark, awkward_dir, table, tmp_path, stream
):
    def write_input_batch(file_name, ids):
        hits = [hit(i, f"new {i}", NOON + timedelta(seconds=i)) for i in ids]
        staged_files = [
            {
                "file_id": i,
                "content": f"{made_up.HEADER}\n{made_up.csv_record(f'new {i}')}",
            }
            for i in ids
        ]
        made_up.write_parquet_file(
            tmp_path / "page_hits.parquet" / file_name, "page_hits", hits
        )
        made_up.write_parquet_file(
            tmp_path / "staged_files.parquet" / file_name, "staged_files", staged_files
        )

    entries = [entry(f"known {i}", NOON) for i in range(STORED)]
    lookup_df = read_table(
        spark,
        made_up.write_input_tables(tmp_path / "known", agent_lookup=entries),
        "agent_lookup",
    )

    def run_stream_to_completion():
        hits_df, files_df = (
            stream_table(spark, str(tmp_path), name)
            for name in ("page_hits", "staged_files")
        )
        start_query, *args = {
            "lookup": (
                agents.append_new_agents,
                hits_df,
                shop.rules(spark, awkward_dir),
                table,
            ),
            "alerts": (agents.alert_on_unknown_agents, hits_df, lookup_df, table),
            "enrich": (enrich_hits, hits_df, lookup_df, table),
            "files": (staged.load_staged_files, files_df, table, f"{table}_rejects"),
        }[stream]
        run = RecordedRun(str(tmp_path / "progress"))
        start_query(*args, run).awaitTermination()
        return run.tasks

    with session_settings(
        spark, {BROADCAST_BYTES: 2_000, "spark.sql.autoBroadcastJoinThreshold": 2_000}
    ):
        write_input_batch("backlog.parquet", range(STORED))
        run_stream_to_completion()
        write_input_batch("tiny.parquet", range(STORED - 1, STORED + 2))
        tasks = run_stream_to_completion()
    assert (
        refresh_and_read_table(
            spark, f"{table}_pending" if stream == "alerts" else table
        ).count()
        == STORED + 2
    )
    assert 0 < sum(task.sent for task in tasks) < 200
