"""Helpers for inspecting, creating and reading catalog tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from devicebook.settings import SettingsError
from devicebook.sources.folders import list_folder, exact_path, make_folder
from devicebook.sources.scratch import new_scratch_path, unique_name
from devicebook.sources.sql import quote_name, quote_value


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    return spark.catalog.databaseExists(quote_name(namespace))


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it doesn't exist, in the warehouse unless a location is given."""
    location_clause = f" LOCATION {quote_value(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{location_clause}"
    )


def scratch_namespace(spark: SparkSession) -> str:
    """Create a unique namespace in scratch storage and return its name."""
    namespace = unique_name("devicebook")
    create_namespace(spark, namespace, new_scratch_path(spark, "tables"))
    return namespace


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table is in the catalog, ignoring any files left by a dropped table."""
    return spark.catalog.tableExists(quote_name(table))


def new_table_location(spark: SparkSession, table: str) -> str:
    """Return a previously unused location for the table under its namespace's directory."""
    namespace, _, name = table.rpartition(".")
    namespace_uri = spark.catalog.getDatabase(
        quote_name(namespace or spark.catalog.currentDatabase())
    ).locationUri
    return f"{unquote(namespace_uri).rstrip('/')}/{unique_name(name.lower())}"


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> bool:
    """Create an empty table at a new location unless it already exists. Return whether it was created."""
    if table_exists(spark, table):
        return False
    columns = ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f" PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    location = new_table_location(spark, table)
    make_folder(spark, location)
    spark.sql(
        f"CREATE TABLE {quote_name(table)} ({columns}) USING parquet{partition_clause} LOCATION {quote_value(location)}"
    )
    return True


def ensure_partitioned_table(
    spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str]
) -> None:
    """Create a partitioned table or, if it exists, recover any partitions left unregistered by a crash."""
    if not create_table(spark, table, schema, partition_by):
        spark.catalog.recoverPartitions(quote_name(table))


def register_external_table(spark: SparkSession, table: str, location: str) -> None:
    """Register a Parquet directory as an external table, unless the table already exists."""
    if table_exists(spark, table):
        return
    data_entries = [
        name for name in list_folder(spark, location) if not name.startswith(("_", "."))
    ]
    if not data_entries:
        raise SettingsError(f"{location} holds no table to adopt")
    spark.sql(
        f"CREATE TABLE {quote_name(table)} USING parquet LOCATION {quote_value(location)}"
    )
    if any("=" in name for name in data_entries):
        spark.catalog.recoverPartitions(quote_name(table))


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the table's catalog metadata, such as its `provider`, `location` and `partition_columns`."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)} AS JSON").first()[0]
    )
    return {
        "partition_columns": [],
        **metadata,
        "location": unquote(metadata["location"]).rstrip("/"),
    }


def refresh_and_read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table, since cached file listings would miss writes from other sessions."""
    spark.catalog.refreshTable(quote_name(table))
    return spark.table(quote_name(table))


def invalidate_file_cache(spark: SparkSession, table: str, location: str) -> None:
    """Invalidate the session's cached file listing for the table. Unlike `refreshTable`, this lists no files."""
    session_state = spark._jsparkSession.sessionState()
    name = ".".join(table.split(".")[-2:])
    session_state.catalog().refreshTable(
        session_state.sqlParser().parseTableIdentifier(quote_name(name))
    )
    spark.catalog.refreshByPath(location)


def list_data_files(spark: SparkSession, table: str) -> set[str]:
    """Return the table's data file paths. Appends only add files, so the set acts as a snapshot of the table."""
    return set(map(unquote, refresh_and_read_table(spark, table).inputFiles()))


def read_data_files(
    spark: SparkSession, table: str, files: Collection[str]
) -> DataFrame:
    """Read a subset of an unpartitioned Parquet table's files, given as paths from `list_data_files`."""
    df = spark.table(quote_name(table))
    return (
        spark.read.schema(df.schema).parquet(*map(exact_path, files))
        if files
        else df.limit(0)
    )


def read_appended_rows(
    spark: SparkSession, table: str, previous_files: Collection[str]
) -> DataFrame:
    """Read the rows appended since `list_data_files` returned `previous_files`, scanning only the new files."""
    return read_data_files(
        spark, table, list_data_files(spark, table).difference(previous_files)
    )


def open_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a configured table: from a Parquet path if `name_or_path` contains '/', otherwise from the catalog."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    if not table_exists(spark, name_or_path):
        raise SettingsError(f"there is no table {name_or_path}")
    return refresh_and_read_table(spark, name_or_path)


def get_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Return a table property, or None if it isn't set."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").collect()).get(key)


def set_property(spark: SparkSession, table: str, key: str, value: str | None) -> None:
    """Set a table property, or unset it if `value` is None."""
    if value is None:
        spark.sql(
            f"ALTER TABLE {quote_name(table)} UNSET TBLPROPERTIES IF EXISTS ({quote_value(key)})"
        )
    else:
        spark.sql(
            f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({quote_value(key)} = {quote_value(value)})"
        )
