"""Assign documents to shards of nearly equal byte size using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, struct, xxhash64

from devicebook.llm.columns import (
    text_digest,
    text_or_empty,
    with_joined_columns_numbered,
)
from devicebook.llm.totals import with_prefix_sums
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize, materialize_measured

# A group is heavy if it exceeds this multiple of the mean size, so fewer than 1 / factor of the groups can be heavy.
_HEAVY_GROUP_FACTOR = 16


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    group: Column | None = None,
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot` (a contiguous zero-based index within the shard).

    The size is the text's UTF-8 byte length plus one for a separator, so a null or empty text has size 1. Groups are
    never split: a group larger than the mean shard size gets its own shard, and some shards stay empty if there are
    fewer groups than shards. Slots are ordered by `doc_id`. Each duplicate row adds its size and gets its own slot.
    Ties are broken by the grouping key, so the result doesn't depend on how the input is partitioned.

    Args:
        documents: A DataFrame with `doc_id` and `text` columns.
        n_shards: The number of shards.
        group: The grouping key. Rows with equal keys, including nulls, share a shard. Defaults to the text digest.
        groups_per_task: The approximate number of groups per task. Keep it well above the number of shards.
    """
    if n_shards < 1 or groups_per_task < 1:
        raise ValueError("shards and groups_per_task must be positive")
    size = octet_length(text_or_empty()).cast("long") + 1
    group = struct((text_digest() if group is None else group).alias("value"))
    join_key = struct(
        col("doc_id").alias("doc_id"), group.alias("group"), size.alias("size")
    )

    members = documents.groupBy(join_key.alias("key")).agg(count("*").alias("copies"))
    members = materialize(members.withColumn("group", col("key.group")), "members")
    groups = members.groupBy("group").agg(
        F.sum(col("key.size") * col("copies")).alias("bytes")
    )
    assignments = Dimension(
        _place(groups, n_shards, groups_per_task).drop("bytes"), "group"
    ).join(members, "inner")
    slots = with_prefix_sums(
        assignments.drop("group"), ["key"], ["shard"], first_slot=col("copies")
    )

    def build_columns(assignment: Column, copy_index: Column) -> dict[str, Column]:
        return {
            "size": assignment["size"],
            "shard": assignment["shard"],
            "slot": assignment["first_slot"] + copy_index,
        }

    return with_joined_columns_numbered(
        documents,
        join_key,
        slots.select("key", "key.size", "shard", "first_slot"),
        build_columns,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write each shard to a `shard=<number>` partition in a new directory.

    Multiple tasks may write one shard. Reading its files in name order yields its rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard assigned to each size, given each shard's existing load.

    Every size starts as a partial partition with one non-empty subset, and the loads form one more partition. The
    two partitions with the largest spread are merged, pairing the largest subset of one with the smallest of the
    other, until one remains. A partition stores only its non-empty subsets, in descending order, as
    (sum, lowest member index) pairs.
    """
    n_shards = len(loads)

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == n_shards else 0) - subsets[0][
            0
        ], subsets

    # The loads are members 0 to n_shards - 1, so each final subset's lowest member is its shard index.
    heap = [make_heap_entry([(load, shard) for shard, load in enumerate(loads)])]
    heap += [
        make_heap_entry([(size, member)]) for member, size in enumerate(sizes, n_shards)
    ]
    heapq.heapify(heap)
    parents = list(range(n_shards + len(sizes)))
    while len(heap) > 1:
        (_, target), (_, source) = heapq.heappop(heap), heapq.heappop(heap)
        n_subsets = len(target)
        for target_index, (size, member) in zip(reversed(range(n_shards)), source):
            if target_index < n_subsets:
                load, target_member = target[target_index]
                parents[max(member, target_member)] = min(member, target_member)
                target[target_index] = (load + size, min(member, target_member))
            else:
                target.append((size, member))
        heapq.heappush(heap, make_heap_entry(target))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[n_shards:]


def _place(groups: DataFrame, n_shards: int, groups_per_task: int) -> DataFrame:
    """Add a `shard` column to a DataFrame of `group` and `bytes`.

    Each task runs largest differencing on a bounded subset of the groups. A single task can't compensate for a heavy
    group, so heavy groups are assigned first, recursively, and every task starts from a proportional share of the
    resulting shard loads.
    """
    groups, (n_groups, total_bytes) = materialize_measured(
        groups, "groups", struct(count("*"), F.sum("bytes"))
    )
    if not n_groups:
        return groups.withColumn("shard", lit(0))
    loads, heavy = [0] * n_shards, None
    if n_groups > groups_per_task:
        is_heavy = col("bytes") > _HEAVY_GROUP_FACTOR * total_bytes / n_groups
        heavy = _place(groups.filter(is_heavy), n_shards, groups_per_task)
        groups = groups.filter(~is_heavy)
        for shard, load in heavy.groupBy("shard").sum("bytes").collect():
            loads[shard] = load
    light_bytes = total_bytes - sum(loads)

    def assign_shards(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("bytes", "descending"), ("hash", "ascending")]
        ).drop_columns(["hash", "task"])
        sizes = table["bytes"].to_pylist()
        fraction = sum(sizes) / light_bytes
        shard_ids = largest_differencing(sizes, [load * fraction for load in loads])
        return table.append_column("shard", pa.array(shard_ids, pa.int32()))

    hashed = groups.withColumn("hash", xxhash64("group"))
    hashed = hashed.withColumn(
        "task", pmod("hash", lit(math.ceil(n_groups / groups_per_task)))
    )
    light = hashed.groupBy("task").applyInArrow(
        assign_shards, groups.withColumn("shard", lit(0)).schema.toNullable()
    )
    return materialize(light if heavy is None else light.unionByName(heavy), "placed")
