"""Loading a work list in batches, ordered by ascending last-seen timestamp."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, max_by, min_by, unix_date

from devicebook.operators.numbering import with_position
from devicebook.parsing.records import Parser, to_lookup_rows
from devicebook.schema import AGENT, LAST_SEEN
from devicebook.session import iter_concurrent_results
from devicebook.settings import BATCH_SIZE
from devicebook.sources.scratch import materialize, new_scratch_path
from devicebook.sources.writing import StagingArea, staging_area

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchProgress:
    """The status of one batch and the metrics observed while writing it.

    Attributes:
        batch_no, batch_count: The batch number and the total number of batches.
        rows_loaded: The number of rows written by this batch.
        rows_total: The number of rows written by the load so far.
        newest_seen: The latest last-seen timestamp written by this batch.
        failed: Whether the load failed at this batch, in which case none of the batch's rows are committed.
    """

    batch_no: int
    batch_count: int
    rows_loaded: int
    rows_total: int
    newest_seen: datetime | None = None
    failed: bool = False


def log_progress(progress: BatchProgress) -> None:
    """Log the outcome of a batch. This is the default progress callback."""
    if progress.failed:
        log.error(
            "Batch %d of %d failed; the earlier ones are kept",
            progress.batch_no,
            progress.batch_count,
        )
    else:
        log.info(
            "Stored batch %d of %d with %d rows",
            progress.batch_no,
            progress.batch_count,
            progress.rows_loaded,
        )


@dataclass(frozen=True)
class Batches:
    """A work list of `agent_count` agents, or a prefix of it, with 1-based `position` and `batch_no` columns."""

    agents: DataFrame
    agent_count: int
    size: int

    @classmethod
    def cut(
        cls,
        agents: DataFrame,
        batch_size: int = BATCH_SIZE,
        stop_after: int | None = None,
    ) -> Batches:
        """Sort distinct agents by last-seen timestamp, then by agent string, nulls first, and split them into batches.

        Agents from days that a load with the same `stop_after` won't reach are counted, but not sorted or included.
        """
        agents, excluded_count = (
            (agents, 0)
            if stop_after is None
            else _select_oldest_days(agents, stop_after * batch_size)
        )
        numbered, count = with_position(agents, [LAST_SEEN, AGENT])
        return cls(
            numbered.withColumn(
                "batch_no", expr(f"(position - 1) div {batch_size} + 1")
            ),
            count + excluded_count,
            batch_size,
        )

    @property
    def count(self) -> int:
        return math.ceil(self.agent_count / self.size)

    def load(
        self,
        parser: Parser,
        table: str,
        on_batch: Callable[[BatchProgress], None] = log_progress,
        stop_after: int | None = None,
    ) -> int:
        """Parse and append all batches, or the first `stop_after`, in order. Return the number of rows written.

        Batches are parsed concurrently, each into a staging file that is invisible to readers. A batch is published and
        reported as soon as it and all earlier ones are complete. If a batch fails, exactly the earlier ones are
        committed; the batch is reported as failed and its error is re-raised.
        """
        spark, rows_written = self.agents.sparkSession, 0
        batch_numbers = range(
            1, 1 + (self.count if stop_after is None else min(stop_after, self.count))
        )
        if not batch_numbers:
            return 0
        # Partition by batch so that each batch scans only its own agents.
        scratch_path = new_scratch_path(spark, "batches")
        batched_df = self.agents.drop("position")
        batched_df.filter(col("batch_no") <= batch_numbers[-1]).write.partitionBy(
            "batch_no"
        ).parquet(scratch_path)
        schema = batched_df.drop("batch_no").schema

        def stage_batch(
            staging: StagingArea, batch_no: int
        ) -> tuple[str, int, datetime | None]:
            agents = spark.read.schema(schema).parquet(
                f"{scratch_path}/batch_no={batch_no}"
            )
            observation = Observation()
            metrics = F.count("*").alias("rows"), F.max(LAST_SEEN).alias("newest")
            staged_path = staging.stage(
                to_lookup_rows(parser.parse(agents)).observe(observation, *metrics)
            )
            return staged_path, observation.get["rows"], observation.get["newest"]

        with staging_area(spark, table) as staging:
            with closing(
                iter_concurrent_results(
                    spark,
                    (
                        partial(stage_batch, staging, batch_no)
                        for batch_no in batch_numbers
                    ),
                )
            ) as results:
                for batch_no in batch_numbers:
                    try:
                        staged_path, row_count, max_last_seen = next(results)
                        staging.publish(staged_path)
                    except Exception:
                        on_batch(
                            BatchProgress(
                                batch_no, self.count, 0, rows_written, failed=True
                            )
                        )
                        raise
                    rows_written += row_count
                    on_batch(
                        BatchProgress(
                            batch_no, self.count, row_count, rows_written, max_last_seen
                        )
                    )
        return rows_written

    def summary(self, lookup: DataFrame) -> DataFrame:
        """Return one row of statistics per batch for a lookup loaded from these batches."""
        loaded_agents = self.agents.join(lookup.select(AGENT, "is_bot"), AGENT)
        return loaded_agents.groupBy("batch_no").agg(
            lit(self.count).cast("long").alias("batch_count"),
            F.count("*").alias("rows_loaded"),
            F.max("position").alias("rows_total"),
            min_by(AGENT, "position").alias("first_agent"),
            max_by(AGENT, "position").alias("last_agent"),
            F.max(LAST_SEEN).alias("newest_seen"),
            count_if("is_bot").alias("bot_rows"),
        )


def _select_oldest_days(agents: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Return all agents from the days spanned by the oldest `min_count` (nulls first), and the number excluded."""
    agents = materialize(agents, "agents")
    day = unix_date(col(LAST_SEEN).cast("date"))
    counts_by_day = dict(agents.groupBy(day).count().collect())
    total_count = sum(counts_by_day.values())
    selected_count = counts_by_day.pop(None, 0)
    for next_day, count in sorted(counts_by_day.items()):
        if selected_count >= min_count:
            return (
                agents.filter(day.isNull() | (day < next_day)),
                total_count - selected_count,
            )
        selected_count += count
    return agents, 0
