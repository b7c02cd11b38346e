"""Distributed prefix sums over a whole table or arbitrarily large groups, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from devicebook.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """For each `name=value`, add a column with the exclusive prefix sum of `value` within each `group_by` group.

    `order_by` must have no ties, and the `group_by` columns must not contain nulls. Range partitioning samples the
    input, so it is read twice. Sums are computed within each range, then offset by the totals of the preceding ranges.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranged")
    keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    local_window = Window.partitionBy(*keys).orderBy(*order_by)

    totals = partitioned.groupBy(*keys).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    offsets = totals.select(
        *keys,
        struct(
            *[
                _exclusive_prefix_sum(col(name), group_window).alias(name)
                for name in values
            ]
        ).alias("_base"),
    )
    prefix_sums = {
        name: col("_base")[name] + _exclusive_prefix_sum(value, local_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, keys).withColumns(prefix_sums).drop("_range", "_base")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
