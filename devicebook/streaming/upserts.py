"""Merge-on-read upserts on plain Parquet. Write cost scales with the changes rather than the table size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from devicebook.sources.sql import quote_name
from devicebook.sources.tables import create_table
from devicebook.sources.writing import WriteMode, write_table

COMPACTION_INTERVAL = 100


@dataclass(frozen=True)
class UpsertTable:
    """A view `name` that exposes the latest row per key from the append-only changelog table `<name>_changes`.

    A replayed micro-batch writes identical row versions, which the view deduplicates.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    compact_every: int = COMPACTION_INTERVAL

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def create(self, spark: SparkSession) -> None:
        """Create the changelog table and the view if they don't exist."""
        create_table(
            spark,
            self.changes,
            StructType([*self.schema, StructField("batch_id", LongType())]),
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quote_name(self.name)} AS {self._newest_sql('true')}"
        )

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the table snapshot before `batch_id`, ignoring writes from interrupted attempts of that batch."""
        spark.catalog.refreshTable(quote_name(self.changes))
        return spark.sql(self._newest_sql(f"batch_id < {batch_id}"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's new and updated rows, compacting the changelog first every `compact_every` batches."""
        if batch_id and batch_id % self.compact_every == 0:
            self._write(
                self.before(df.sparkSession, batch_id), batch_id - 1, WriteMode.TRUNCATE
            )
        self._write(df, batch_id, WriteMode.APPEND)

    def _write(self, df: DataFrame, batch_id: int, mode: WriteMode) -> None:
        write_table(
            df.withColumn("batch_id", lit(batch_id).cast("long")), self.changes, mode
        )

    def _newest_sql(self, condition: str) -> str:
        columns = [
            name if name in self.keys else f"max_by({name}, batch_id) AS {name}"
            for name in self.schema.names
        ]
        source = f"{quote_name(self.changes)} WHERE {condition}"
        return (
            f"SELECT {', '.join(columns)} FROM {source} GROUP BY {', '.join(self.keys)}"
        )
