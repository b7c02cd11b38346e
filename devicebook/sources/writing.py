"""Write DataFrames to catalog tables.

Plain Parquet tables have no transactions, so each table must have one writer at a time.
"""

from __future__ import annotations

import logging
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import Enum
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import StructType

from devicebook.sources.folders import (
    list_folder,
    make_folder,
    move_data_files,
    staging_folder,
)
from devicebook.sources.scratch import unique_name
from devicebook.sources.sql import quote_name, quote_value, temp_view
from devicebook.sources.tables import (
    create_table,
    refresh_and_read_table,
    describe_table,
    invalidate_file_cache,
    new_table_location,
)

log = logging.getLogger(__name__)

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteMode(str, Enum):
    """How a write handles existing rows in the table; see `write_table`."""

    TRUNCATE = "WRITE_TRUNCATE"
    APPEND = "WRITE_APPEND"
    EMPTY = "WRITE_EMPTY"


class TableNotEmptyError(RuntimeError):
    """Raised when a `WRITE_EMPTY` write targets a non-empty table."""


def write_table(
    rows: DataFrame,
    table: str,
    mode: WriteMode | str = WriteMode.EMPTY,
    partition_by: Sequence[str] = (),
) -> int:
    """Write rows to a table, creating it if needed, and return the number of rows written.

    `WRITE_APPEND` appends the rows. `WRITE_EMPTY` raises `TableNotEmptyError` if the table isn't empty.
    `WRITE_TRUNCATE` writes to a new directory and then swaps the table's location, so the input may be
    derived from the table itself, a failure preserves the old data, and in-flight reads can finish.
    The old directory is logged and left in place. A partitioned table is swapped one partition at a
    time, so it stays readable throughout, with each partition replaced atomically.

    `partition_by` sets the partition columns of a new table and repartitions the input by those columns.
    """
    spark, mode = rows.sparkSession, WriteMode(mode)
    created = create_table(spark, table, rows.schema, partition_by)
    if (
        mode is WriteMode.EMPTY
        and not created
        and not refresh_and_read_table(spark, table).isEmpty()
    ):
        raise TableNotEmptyError(f"{table} already has rows")
    if partition_by:
        rows = _repartition_for_write(rows, partition_by)
    if mode is WriteMode.TRUNCATE and not created:
        return _write_and_count(rows, table, _replace_contents)
    return _write_and_count(rows, table, _insert)


def replace_partitions(rows: DataFrame, table: str) -> int:
    """Overwrite only the partitions present in `rows`, using the same location swap as `WRITE_TRUNCATE`."""
    partition_by = describe_table(rows.sparkSession, table)["partition_columns"]
    if not partition_by:
        raise ValueError(f"{table} has no partitions")
    return _write_and_count(
        _repartition_for_write(rows, partition_by), table, _write_and_swap_partitions
    )


@dataclass(frozen=True)
class StagingArea:
    """Two-phase appends: slow staging writes may run concurrently, then each is published with a single rename.

    Neither phase opens the table, which avoids relisting the files of all previous appends.
    """

    spark: SparkSession
    table: str
    schema: StructType
    location: str
    folder: str

    def stage(self, rows: DataFrame) -> str:
        """Write `rows` in one task to a single file hidden from readers, and return its directory."""
        staged_dir = f"{self.folder}/{unique_name('rows')}"
        _align_to_table_schema(rows, self.table, self.schema).coalesce(1).write.option(
            "maxRecordsPerFile", 0
        ).parquet(staged_dir)
        return staged_dir

    def publish(self, staged_dir: str) -> None:
        move_data_files(self.spark, staged_dir, self.location)
        invalidate_file_cache(self.spark, self.table, self.location)


@contextmanager
def staging_area(spark: SparkSession, table: str) -> Iterator[StagingArea]:
    """Yield a `StagingArea` for an unpartitioned Parquet table. Unpublished files are discarded on exit."""
    metadata = describe_table(spark, table)
    if metadata["provider"].lower() != "parquet" or metadata["partition_columns"]:
        raise ValueError(f"{table} isn't an unpartitioned Parquet table")
    with staging_folder(spark, metadata["location"]) as staging_dir:
        yield StagingArea(
            spark,
            table,
            spark.table(quote_name(table)).schema,
            metadata["location"],
            staging_dir,
        )


def _repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows in one pass into even tasks that each write few files. Large partitions are split by size.

    A temporary sequence column goes through the shuffle. It preserves row order and prevents large numbers of exact
    duplicates from compressing so well that a skewed partition looks too small to split.
    """
    rebalanced_df = rows.withColumn("_place", monotonically_increasing_id()).hint(
        "rebalance", *partition_by
    )
    return rebalanced_df.sortWithinPartitions(*partition_by, "_place").drop("_place")


def _align_to_table_schema(
    rows: DataFrame, table: str, schema: StructType | None = None
) -> DataFrame:
    """Align `rows` to the table's schema by column name. `schema` is read from the catalog if not provided."""
    schema = schema or rows.sparkSession.table(quote_name(table)).schema
    if sorted(schema.names) != sorted(rows.columns):
        raise ValueError(
            f"{table} has the columns {schema.names}, but the load has {rows.columns}"
        )
    return rows.to(schema)


def _write_and_count(
    rows: DataFrame, table: str, write_fn: Callable[[DataFrame, str], object]
) -> int:
    """Write `rows` to the table with `write_fn` and return the row count observed during the write."""
    observation = Observation()
    write_fn(
        _align_to_table_schema(rows, table).observe(
            observation, count("*").alias("rows")
        ),
        table,
    )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, table)
    return row_count


def _insert(rows: DataFrame, table: str) -> None:
    # A job commit picks up all finished task output under its attempt ID. With the default ID of 0, that
    # would include files left by a killed run, duplicating rows that the next run writes again.
    attempt_option = (
        f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
    )
    with temp_view(rows) as view:
        rows.sparkSession.sql(
            f"INSERT INTO {quote_name(table)} WITH ({attempt_option}) SELECT * FROM {view}"
        )


def _replace_contents(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    old_location = describe_table(spark, table)["location"]
    new_location = _write_and_swap_partitions(rows, table, empty_others=True)
    spark.sql(
        f"ALTER TABLE {quote_name(table)} SET LOCATION {quote_value(new_location)}"
    )
    log.info(
        "%s now lies in %s; its earlier contents remain in %s",
        table,
        new_location,
        old_location,
    )


def _write_and_swap_partitions(
    rows: DataFrame, table: str, empty_others: bool = False
) -> str:
    """Write to a new location, atomically repoint each written partition to it, and return the location."""
    spark = rows.sparkSession
    quoted_table = quote_name(table)
    metadata = describe_table(spark, table)
    location = new_table_location(spark, table)
    rows.write.format(metadata["provider"]).partitionBy(
        metadata["partition_columns"]
    ).save(location)
    if not metadata["partition_columns"]:
        return location

    paths = [""]
    for _ in metadata["partition_columns"]:
        paths = [
            f"{path}/{entry}"
            for path in paths
            for entry in list_folder(spark, location + path)
            if "=" in entry
        ]
    written = {path.removeprefix("/") for path in paths}
    existing = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {quoted_table}").collect()
    }
    location_clauses = {
        partition: f"LOCATION {quote_value(f'{location}/{partition}')}"
        for partition in written | existing
    }
    if add_clauses := [
        f"{_partition_clause(partition)} {location_clauses[partition]}"
        for partition in written - existing
    ]:
        spark.sql(f"ALTER TABLE {quoted_table} ADD {' '.join(add_clauses)}")
    # Empty the other partitions instead of dropping them: dropping a managed table's partition deletes its files.
    for partition in sorted(existing if empty_others else existing & written):
        make_folder(spark, f"{location}/{partition}")
        spark.sql(
            f"ALTER TABLE {quoted_table} {_partition_clause(partition)} SET {location_clauses[partition]}"
        )
    return location


def _partition_clause(partition: str) -> str:
    """Build the SQL `PARTITION` clause for a partition path such as `day=2025-01-10/hour=7`."""
    pairs = [map(unquote, part.split("=")) for part in partition.split("/")]
    specs = [
        f"{quote_name(key)} = {'NULL' if value == _NULL_PARTITION else quote_value(value)}"
        for key, value in pairs
    ]
    return f"PARTITION ({', '.join(specs)})"
