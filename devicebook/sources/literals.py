"""Build small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    values = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )
