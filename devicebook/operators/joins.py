"""Joins that handle skewed keys.

Adaptive query execution (AQE) can't split a skewed join whose other side ends in an aggregation on the join key,
such as a deduplicated lookup. These joins either materialize that side first or handle the skew explicitly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from devicebook.session import HOT_KEY_ROWS, get_broadcast_threshold, get_tuning_setting
from devicebook.sources.scratch import materialize, materialize_measured

_ROW_OVERHEAD_BYTES = 32
_SAMPLED_ROWS_PER_SALT = 20
_MAX_HOT_KEYS = 20_000
_MAX_SALTS = 50_000


def find_missing_keys(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key missing from `stored_df`, with the max of each other column. Null keys never match.

    This combines an aggregation and an anti-join in one shuffle, with both sides aggregated map-side. With an
    explicit anti-join, the optimiser pushes the join below the aggregation and sends all rows for a key to one task.
    """
    stored_keys_df = stored_df.select(*keys).dropna().withColumn("_stored", lit(True))
    combined_df = df.unionByName(stored_keys_df, allowMissingColumns=True)
    max_aggs = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return (
        combined_df.groupBy(*keys)
        .agg(*max_aggs)
        .filter("_stored IS NULL")
        .drop("_stored")
    )


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-hot, hot), where a hot key is too large for one task. `df` should be cheap to rescan."""
    hot_keys_df = _estimate_hot_keys(df, key)
    if hot_keys_df is None:
        return df, df.limit(0)
    is_hot = xxhash64(key) == col("_hash")
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with at most a few rows per join key.

    A dimension is broadcast only if its measured size is below the broadcast threshold. Otherwise the facts must
    be shuffled, and the four join methods differ in how they limit skew and shuffle size.

    Attributes:
        rows: The dimension's rows.
        key: The join key column.
        size: An upper bound on the size in bytes, or None if unknown.
        is_stored: Whether the rows are read directly from files.
        is_hashed: Whether to use a shuffle hash join instead of a sort-merge join.
    """

    rows: DataFrame
    key: str
    size: int | None = None
    is_stored: bool = False
    is_hashed: bool = False

    @classmethod
    def measured(
        cls, df: DataFrame, key: str, bound: DataFrame | None = None
    ) -> Dimension:
        """Create a dimension sized from `df`, or from `bound`, which is at least as large but cheaper to scan."""
        bound = df if bound is None else bound
        return cls(df, key, bound.agg(_total_bytes(bound)).collect()[0][0])

    @classmethod
    def stored(cls, df: DataFrame, key: str, label: str) -> Dimension:
        """Materialize an expensive DataFrame to scratch storage, measuring its size during the write."""
        df, size_bytes = materialize_measured(df, label, _total_bytes(df))
        return cls(df, key, size_bytes, is_stored=True)

    @classmethod
    def keys_of(cls, batch_df: DataFrame, key: str) -> Dimension:
        """Measure and return a batch's distinct keys for filtering a large table. The batch must be cheap to rescan."""
        return cls.measured(batch_df.select(key).distinct(), key)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    @property
    def is_small(self) -> bool:
        """Whether the dimension is small enough to broadcast. Always false if the session disables broadcasts."""
        return self.size is not None and self.size < get_broadcast_threshold(
            self.rows.sparkSession
        )

    def narrowed(self, df: DataFrame) -> Dimension:
        """Create a dimension that reuses this key and size bound. `df` must be no larger than the current rows."""
        return Dimension(df, self.key, self.size)

    def renamed(self, **column_mapping: str) -> Dimension:
        """Return a copy with columns renamed, given as old=new."""
        renamed_df = self.rows.toDF(
            *[column_mapping.get(column, column) for column in self.rows.columns]
        )
        return replace(
            self, rows=renamed_df, key=column_mapping.get(self.key, self.key)
        )

    def join(
        self, facts_df: DataFrame, how: str = "left", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts_df` to the dimension on its key; `how` is left, inner, left_semi or left_anti.

        Hot keys are salted across several tasks, and their dimension rows are replicated for each salt.
        They are detected by sampling `facts_df`. If that is expensive to compute, pass a cheaper
        DataFrame as `keys_like`, in which each key is at least as frequent.
        """
        hot_keys_df = (
            None
            if self.is_small
            else _estimate_hot_keys(
                facts_df if keys_like is None else keys_like, self.key
            )
        )
        return (
            self.join_even(facts_df, how)
            if hot_keys_df is None
            else self._salted_join(facts_df, hot_keys_df, how)
        )

    def join_even(self, facts_df: DataFrame, how: str = "left") -> DataFrame:
        """Join without skew handling, for facts that are already aggregated and so have no hot keys."""
        return facts_df.join(
            broadcast(self.rows) if self.is_small else self._shuffled(self.rows),
            self.key,
            how,
        )

    def join_scanned(self, facts_df: DataFrame, how: str = "left") -> DataFrame:
        """Join facts read directly from a large table, scanning it only once.

        A dimension that can't be broadcast is materialized. Both sides are then plain scans, so AQE splits a hot
        key's rows, including exact duplicates, by actual size. Falls back to salting if AQE skew joins are disabled.
        """
        if self.is_small or not _is_skew_join_enabled(facts_df):
            return self.join(facts_df, how)
        dimension_df = (
            self.rows if self.is_stored else materialize(self.rows, "dimension")
        )
        return facts_df.join(self._shuffled(dimension_df), self.key, how)

    def join_batch(
        self, facts_df: DataFrame, how: str = "left", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join a cached micro-batch, or facts derived from the micro-batch passed as `keys_like`.

        If the batch's keys are small enough to broadcast, only the matching dimension rows are shuffled.
        """
        batch_keys = (
            None
            if self.is_small
            else Dimension.keys_of(
                facts_df if keys_like is None else keys_like, self.key
            )
        )
        if batch_keys is None or not batch_keys.is_small:
            return self.join_scanned(facts_df, how)
        return replace(self, rows=batch_keys.matching(self.rows)).join_scanned(
            facts_df, how
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Semi-join `df`, which must have no hot keys, to the dimension. Avoids a shuffle if the dimension is small."""
        return self.join_even(df, "left_semi")

    def _shuffled(self, df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if self.is_hashed else df

    def _salted_join(
        self, facts_df: DataFrame, hot_keys_df: DataFrame, how: str
    ) -> DataFrame:
        """Join on the key and `_slot`, the key's hash XORed with a salt.

        Sorting by `_slot` first also avoids comparing long keys that share a common prefix.
        """

        def with_salted_hash(df: DataFrame, salt: Column) -> DataFrame:
            salt_counts_df = (
                df.withColumn("_hash", xxhash64(self.key))
                .join(hot_keys_df, "_hash", "left")
                .fillna(1, ["_salts"])
            )
            return salt_counts_df.withColumn("_salt", salt).select(
                *df.columns, expr("_hash ^ _salt AS _slot")
            )

        hashable_columns = [
            name
            for name, dtype in facts_df.dtypes
            if name != self.key and not re.search("map<|variant", dtype)
        ]
        # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable across retries.
        salted_facts_df = with_salted_hash(
            facts_df,
            pmod(xxhash64(spark_partition_id(), *hashable_columns), col("_salts")),
        )
        replicated_df = with_salted_hash(
            self.rows, expr("explode(sequence(0, _salts - 1))")
        )
        return salted_facts_df.join(
            self._shuffled(replicated_df), ["_slot", self.key], how
        ).drop("_slot")


def _is_skew_join_enabled(df: DataFrame) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(df.sparkSession.conf.get(name).lower() == "true" for name in config_keys)


def _total_bytes(df: DataFrame) -> Column:
    size_exprs = [_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema]
    return expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}), 0)")


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _bytes_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _bytes_sql("item", data_type.elementType)
        return f"16 + coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {element_size_sql}), 0)"
    return "8"


def _estimate_hot_keys(facts_df: DataFrame, key: str) -> DataFrame | None:
    """Return each hot key's `_hash` and number of `_salts`, or None if there are no hot keys. Null counts as a key.

    Counts are estimated from a sample, which affects only partition balance and never the join result.
    The list is capped so it can be broadcast; a key excluded by the cap has at most 1/20,000 of the rows.
    """
    rows_per_salt = get_tuning_setting(facts_df.sparkSession, HOT_KEY_ROWS)
    samples_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
    counts_df = (
        facts_df.select(key)
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy(xxhash64(key))
        .count()
    )
    hot_key_counts = (
        counts_df.filter(col("count") > samples_per_salt)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None
    values = [
        f"({key_hash}L, {min(math.ceil(count / samples_per_salt), _MAX_SALTS)}L)"
        for key_hash, count in hot_key_counts
    ]
    return broadcast(
        facts_df.sparkSession.sql(f"VALUES {', '.join(values)} AS hot(_hash, _salts)")
    )
