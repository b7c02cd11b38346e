"""Helpers for running streaming queries with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Restarting with the same directory resumes the query.
        every: Trigger interval, such as '1 minute', to run indefinitely. By default the query stops once caught up.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. Interrupted micro-batches are replayed, so `process_batch` must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a micro-batch. Lineage is kept, so they can be recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
