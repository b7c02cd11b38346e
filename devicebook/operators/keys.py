"""Hashed surrogates for long keys that are only compared for equality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, isnotnull, when, xxhash64


def with_hashed_keys(key: str, *tables: DataFrame) -> list[DataFrame]:
    """Replace `key` in each table with its hash, which is cheaper to shuffle and sort. Nulls are preserved.

    Grouping, counting and joining on the key stay exact: the keys of all tables are first checked for hash
    collisions, and the tables are returned unchanged if any are found.
    """
    keys_df = reduce(DataFrame.union, [df.select(key) for df in tables]).distinct()
    key_count, hash_count = keys_df.agg(
        count(key), count_distinct(_hashed(key))
    ).collect()[0]
    return [
        df.withColumn(key, _hashed(key)) if hash_count == key_count else df
        for df in tables
    ]


def _hashed(key: str) -> Column:
    return when(isnotnull(key), xxhash64(key))
