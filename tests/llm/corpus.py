"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devicebook.session import HOT_KEY_ROWS
from devicebook.sources.scratch import materialize
from tests.support import session_settings


def random_text(seed: object, num_words: int) -> str:
    """Generate seeded random text with no repeated word 5-grams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def make_parquet_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from `rows`, backed by three Parquet files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(3), "made_up")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_parquet_df(spark, rows, "doc_id bigint, text string, source string")


def make_items_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_parquet_df(spark, rows, "item_id bigint, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value, or to a tuple of values if several columns are given."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in df.select("doc_id", *columns).collect()
    }


def force_distributed_execution(spark: SparkSession) -> AbstractContextManager[None]:
    """Simulate large tables: disable broadcasts, lower the hot key threshold, and force multi-task shuffles."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 4,
        HOT_KEY_ROWS: 20,
    }
    return session_settings(spark, settings)
