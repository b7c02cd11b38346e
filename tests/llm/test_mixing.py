"""Tests for source mixing against sequential Sainte-Lague apportionment and iterative target redistribution."""

from collections import Counter, defaultdict

import pytest

from devicebook.llm import jobs
from devicebook.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm.corpus import (
    make_documents_df,
    make_parquet_df,
    force_distributed_execution,
)
from tests.support import to_multiset, get_query_plan, read_input_rows

WEIGHTS = {"hot": 5.0, "small": 7.0, None: 2.0, "other": 3.0}
SOURCES = ["hot"] * 10 + [
    "small",
    None,
    None,
    None,
    "other",
    "other",
    "other",
    "unweighted",
]
ROWS = [
    (doc_id, "word " * (1 + doc_id * 7 % 40), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(360)
]
BLOCK, SHARDS = 16, 3


def reference_targets(sizes, weights, budget):
    targets = {}
    while remaining_sources := weights.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(
            map(weights.get, remaining_sources)
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in remaining_sources
            if scale * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in remaining_sources
        }
    return targets


def build_mix_plan(spark, documents, seed=0):
    weights_df = make_parquet_df(spark, WEIGHTS.items(), "source string, weight double")
    return plan_mix(documents, weights_df, shards=SHARDS, block_tokens=BLOCK, seed=seed)


@pytest.fixture(scope="module")
def mix(spark):
    with force_distributed_execution(spark):
        return build_mix_plan(spark, make_documents_df(spark, ROWS))


@pytest.fixture(scope="module")
def targets():
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(text.split())
    return reference_targets(sizes, WEIGHTS, sizes.total())


def test_quotas_match_sequential_apportionment(mix, targets):
    num_blocks = round(sum(targets.values()) / BLOCK)
    allocated = Counter()
    quotas = Counter()
    for block_index in range(num_blocks):
        next_source = min(
            targets,
            key=lambda source: (
                -round(targets[source] / (2 * allocated[source] + 1), 9),
                source or "",
            ),
        )
        allocated[next_source] += 1
        quotas[block_index * SHARDS // num_blocks, next_source] += 1
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    } == quotas


def test_each_source_is_within_one_block_of_target(mix, targets):
    sampled_words = Counter()
    for row in mix.usage().collect():
        sampled_words[row.source] += row.taken
        assert row.target == pytest.approx(targets.get(row.source, 0))
        # A source is repeated only after a full epoch has been sampled.
        is_repeated = row.target > row.source_size + BLOCK
        assert (
            row.size <= row.taken <= 2 * row.size
            if is_repeated
            else row.taken < row.size + BLOCK
        )
    assert sampled_words["unweighted"] == 0
    assert all(
        abs(sampled_words[source] - target) <= BLOCK
        for source, target in targets.items()
    )


def test_blocks_have_equal_size_and_do_not_overlap_within_epoch(mix):
    block_sizes = defaultdict(int)
    sample_counts = Counter()
    for piece in mix.pieces().collect():
        block_sizes[piece.source, piece.seat] += piece.end_word - piece.first_word
        sample_counts.update(
            (piece.doc_id, piece.epoch, position)
            for position in range(piece.first_word, piece.end_word)
        )
    assert [source for (source, _), size in block_sizes.items() if size != BLOCK] in (
        [],
        ["small"],
    )
    assert set(sample_counts.values()) == {1}


def test_whole_document_mix_is_within_one_document_of_targets_without_python_udfs(
    mix, targets
):
    sampled_words = Counter()
    for row in mix.whole_documents().collect():
        sampled_words[row.source] += len(row.text.split())
    assert sampled_words == pytest.approx(targets, abs=40 + BLOCK)
    assert "Python" not in get_query_plan(mix.whole_documents()) + get_query_plan(
        mix.usage()
    )


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, mix):
    documents = make_documents_df(spark, ROWS[::-1]).coalesce(1)
    assert (
        to_multiset(build_mix_plan(spark, documents).pieces())
        == to_multiset(mix.pieces())
        != to_multiset(build_mix_plan(spark, documents, 1).pieces())
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    documents = make_documents_df(
        spark,
        [(0, "", source) for source in ["b", None, "é", "Z", "b", "src10", "src2"]],
    )
    weights = dict(assign_cyclic_weights(documents, [3, 1, 2, 9]).collect())
    assert weights == {"Z": 3, "b": 1, "src10": 2, "src2": 9, "é": 3, None: 1}


def test_source_mix_job_upsamples_corpus_to_150_percent(spark, shop_dir):
    sizes, sampled_words = Counter(), Counter()
    for row in read_input_rows(shop_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5 * sizes.total())
    for row in jobs.source_mix(spark, shop_dir).collect():
        sampled_words[row.source] += row.taken
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
    assert sampled_words == pytest.approx(targets, rel=0.002)
