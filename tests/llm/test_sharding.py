"""Tests that sharding keeps each group in a single shard and balances shards by byte size."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from devicebook.llm import jobs
from devicebook.llm.sharding import largest_differencing, shard_documents, write_shards
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    force_distributed_execution,
)
from tests.support import read_input_rows


def compute_shard_sizes(sizes, assignments, num_shards):
    return sorted(
        sum(
            size
            for size, assigned_shard in zip(sizes, assignments)
            if assigned_shard == shard
        )
        for shard in range(num_shards)
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.doc_id):
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=30))
def test_two_shard_imbalance_matches_karmarkar_karp_reference(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    min_load, max_load = compute_shard_sizes(
        sizes, largest_differencing(sizes, [0, 0]), 2
    )
    assert max_load - min_load == remaining[0]


def test_largest_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(0).sample(range(1, 10**6), 500)
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_sizes(sizes, largest_differencing(sizes, [0] * 8), 8)
    assert 10 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)


def test_largest_differencing_accounts_for_initial_loads():
    assert largest_differencing([3, 10], [10, 0, 7]) == [2, 1]


@pytest.mark.parametrize("copies", [100, 900])
def test_distributed_balancing_compensates_for_skewed_group(spark, copies):
    rng = random.Random(0)
    texts = [f"{doc_id} " + "é" * rng.randrange(100) for doc_id in range(2000)] + [
        "x" * 100
    ] * copies
    with force_distributed_execution(spark):
        rows = shard_documents(
            make_documents_df(spark, enumerate(texts)), 4, groups_per_task=200
        ).collect()

    [skewed_shard] = {row.shard for row in rows if row.text == texts[-1]}
    loads = compute_shard_sizes(
        [row.size for row in rows], [row.shard for row in rows], 4
    )
    if 101 * copies > sum(loads) / 4:
        assert (
            loads.pop()
            == 101 * copies
            == sum(row.size for row in rows if row.shard == skewed_shard)
        )
    assert loads[-1] - loads[0] < 0.001 * loads[0]
    assert_contiguous_slots(rows)


def test_groups_by_custom_column_and_breaks_ties_independently_of_partitioning(spark):
    documents = make_documents_df(
        spark, [(doc_id, "tie", [None, *"abcde"][doc_id % 6]) for doc_id in range(18)]
    )
    first, second = (
        collect_by_doc_id(
            shard_documents(documents.repartition(num_partitions), 3, col("source")),
            "source",
            "shard",
            "slot",
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert len({assignment[:2] for assignment in first.values()}) == 6
    assert Counter(shard for _, shard, _ in first.values()) == {0: 6, 1: 6, 2: 6}


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    with force_distributed_execution(spark):
        sharded_df = shard_documents(
            make_documents_df(
                spark, [(doc_id, f"{doc_id:03}") for doc_id in range(200)]
            ),
            2,
        )
        write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_sharding_job_splits_corpus_into_eight_balanced_shards(spark, shop_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(shop_dir, "documents")
    }
    rows = jobs.balanced_shards(spark, shop_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = compute_shard_sizes(
        [row.size for row in rows], [row.shard for row in rows], 8
    )
    assert loads[-1] - loads[0] <= 10
    assert_contiguous_slots(rows)
