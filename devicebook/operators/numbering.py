"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from devicebook.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number within its partition in the lower 33 bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based `position` and also return the row count. The ordering must have no ties.

    After a range sort, each partition is numbered independently and offset by the row counts of earlier partitions.
    """
    ranked_df = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id()),
        "ranked",
    )
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    partition_sizes = dict(ranked_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_index = col("position").bitwiseAND((1 << _ROW_BITS) - 1)
    return ranked_df.withColumn("position", partition_offset + row_index), sum(
        partition_sizes.values()
    )
