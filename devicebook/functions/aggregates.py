"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from devicebook.functions.text import as_column


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching the optional `where` condition, returning 0 instead of null."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def top_by_weight(value_col: str, weight_col: str = "hit_rows") -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    return F.min(when(isnotnull(value_col), struct(-col(weight_col), value_col)))[
        value_col
    ]
