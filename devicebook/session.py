"""Spark session setup and library-specific tuning settings."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Maximum measured size, in bytes, for broadcasting a dimension table.
BROADCAST_BYTES = "spark.devicebook.broadcastBytes"
# Row count above which a shuffle join key is treated as skewed and split across tasks.
HOT_KEY_ROWS = "spark.devicebook.hotKeyRows"
_TUNING_DEFAULTS = {BROADCAST_BYTES: 64 * 1024 * 1024, HOT_KEY_ROWS: 20_000}
# Each in-flight action occupies a driver thread.
_MAX_THREADS = 256

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation is slow for wide expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "devicebook",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session for unattended runs. Jobs also run unchanged on any caller-provided session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_tuning_setting(spark: SparkSession, key: str) -> int:
    """Return a library tuning setting from the session config, falling back to its default."""
    return int(spark.conf.get(key, str(_TUNING_DEFAULTS[key])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, capped by `spark.sql.autoBroadcastJoinThreshold` if explicitly set."""
    threshold = get_tuning_setting(spark, BROADCAST_BYTES)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return threshold
    return min(
        threshold,
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def iter_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[T]:
    """Run any number of single-task actions, about one per core at a time, and yield results in submission order.

    Exceptions are also raised in submission order. Closing the iterator waits for in-flight actions to finish.
    """
    max_workers = min(spark.sparkContext.defaultParallelism, _MAX_THREADS)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = (
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        )
        in_flight = deque(islice(futures, max_workers))
        while in_flight:
            result = in_flight.popleft().result()
            in_flight.extend(islice(futures, 1))
            yield result
