"""Helpers for comparing results."""

from __future__ import annotations

import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from devicebook.session import HOT_KEY_ROWS
from devicebook.sources.datasets import SCHEMAS, table_path


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to ignore floating-point error."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def is_usable(agent: str | None) -> bool:
    return bool(agent and agent.strip())


def count_hits_by_agent(data_dir: str) -> Counter:
    """Count page hit rows for each non-blank user agent."""
    return Counter(
        filter(
            is_usable,
            (row["user_agent"] for row in read_input_rows(data_dir, "page_hits")),
        )
    )


def find_unrecognised_agents(data_dir: str) -> set[str]:
    patterns = [
        row["pattern"]
        for row in read_input_rows(data_dir, "agent_rules")
        if row["kind"] == "browser"
    ]
    return {
        agent
        for agent in count_hits_by_agent(data_dir)
        if not any(re.search(pattern, agent) for pattern in patterns)
    }


def run_duckdb_sql(
    data_dir: str, statement: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in tables:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_large_tables(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcast joins and lower the hot key threshold to ten rows."""
    return session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS: 10}
    )


def simulate_large_partitions(
    spark: SparkSession, task_bytes: int
) -> AbstractContextManager[None]:
    """Lower the partition size thresholds and disable coalescing so that AQE treats small tables as large."""
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    settings = {
        **dict.fromkeys(size_keys, task_bytes),
        "coalescePartitions.enabled": "false",
    }
    return session_settings(
        spark, {f"spark.sql.adaptive.{name}": value for name, value in settings.items()}
    )


@dataclass(frozen=True)
class TaskMetrics:
    """Per-task metrics: input rows (from files or cache), shuffle read rows, and shuffle write rows and bytes."""

    scanned: int
    received: int
    sent: int
    sent_bytes: int


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with event log metrics for the tasks run inside the block."""
    [log_file] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    tasks = []
    listener_bus.waitUntilEmpty()
    start_offset = log_file.stat().st_size
    yield tasks
    listener_bus.waitUntilEmpty()
    with log_file.open("rb") as event_log:
        event_log.seek(start_offset)
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                metrics = json.loads(line)["Task Metrics"]
                input_metrics, shuffle_read = (
                    metrics["Input Metrics"],
                    metrics["Shuffle Read Metrics"],
                )
                shuffle_write = [
                    metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
                    for unit in ("Records", "Bytes")
                ]
                tasks.append(
                    TaskMetrics(
                        input_metrics["Records Read"],
                        shuffle_read["Total Records Read"],
                        *shuffle_write,
                    )
                )


def reference_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Compute connected components by merging node sets (union by size)."""
    components: dict[object, set] = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (src, dst)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list({id(members): members for members in components.values()}.values())
