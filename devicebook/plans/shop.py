"""Helpers that map the web shop's tables to the library's settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from devicebook.lookup.worklist import Source
from devicebook.parsing.rules import RuleSet
from devicebook.settings import SourceSettings
from devicebook.sources.datasets import read_table, table_path
from devicebook.sources.tables import scratch_namespace
from devicebook.sources.writing import write_table

# User agent, timestamp and partition fields of each event table.
_FIELDS = {
    "page_hits": ("user_agent", "event_ts", "partition_date"),
    "tracked_actions": ("context.agent", "occurred_at", "occurred_at"),
}
EVENT_TABLES = tuple(_FIELDS)


def source_settings(
    data_dir: str, table_name: str = "page_hits", **overrides: str
) -> SourceSettings:
    """Return the settings for an event table in `data_dir`, with any overrides applied."""
    return replace(
        SourceSettings(table_path(data_dir, table_name), *_FIELDS[table_name]),
        **overrides,
    )


def source(
    spark: SparkSession, data_dir: str, table_name: str = "page_hits", **overrides: str
) -> Source:
    """Read an event table from `data_dir` as a `Source` configured by `source_settings`."""
    return Source(
        read_table(spark, data_dir, table_name),
        source_settings(data_dir, table_name, **overrides),
    )


def rules(spark: SparkSession, data_dir: str) -> RuleSet:
    """Load the parsing rules from the rule table in `data_dir`."""
    return RuleSet.load(read_table(spark, data_dir, "agent_rules"))


def new_scratch_table_name(
    spark: SparkSession, table_name: str = "agent_lookup"
) -> str:
    """Return a qualified table name in a new scratch namespace, without creating the table."""
    return f"{scratch_namespace(spark)}.{table_name}"


def copy_lookup_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Copy the lookup from `data_dir` to a new scratch table and return the table's name."""
    table = new_scratch_table_name(spark)
    write_table(read_table(spark, data_dir, "agent_lookup"), table)
    return table
