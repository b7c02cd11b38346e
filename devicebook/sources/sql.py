"""Quoting and parameter binding helpers that prevent SQL injection."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from devicebook.sources.scratch import unique_name


def quote_name(name: str) -> str:
    """Quote each part of a dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_value(value: str) -> str:
    """Quote a SQL string literal, for statements that don't support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def temp_view(rows: DataFrame) -> Iterator[str]:
    """Register `rows` as a temp view and yield its name. Queries built on it stay valid after it is dropped on exit."""
    name = unique_name("rows")
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


def run_query(
    spark: SparkSession,
    query: str,
    names: Mapping[str, str] | None = None,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run parameterized SQL that references tables or columns as `IDENTIFIER(:key)` and values as `:key`.

    Each parameter is bound as a single identifier or literal, regardless of its content. Query errors propagate.
    """
    names, values = names or {}, values or {}
    if duplicate_keys := names.keys() & values.keys():
        raise ValueError(
            f"given both as a name and as a value: {sorted(duplicate_keys)}"
        )
    return spark.sql(
        query, args={**{key: quote_name(name) for key, name in names.items()}, **values}
    )
