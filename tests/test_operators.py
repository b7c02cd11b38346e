"""Test the generic operators against brute-force references on both the broadcast and salted paths."""

import random
from contextlib import nullcontext
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from devicebook.operators import bloom, timeline
from devicebook.operators.graph import find_chain_ends, connected_components
from devicebook.operators.joins import Dimension, find_missing_keys
from devicebook.operators.numbering import with_position
from devicebook.operators.similarity import find_similar_pairs
from devicebook.session import BROADCAST_BYTES, HOT_KEY_ROWS
from devicebook.sources.scratch import materialize
from tests.support import (
    simulate_large_tables,
    to_multiset,
    reference_connected_components,
    get_query_plan,
    recorded_tasks,
    session_settings,
)

JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["small", "large"])
def either_path(request, spark):
    with simulate_large_tables(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture
def facts(spark):
    """Return a skewed fact table with many rare keys and three hot keys (one null, one in `dimension_rows`)."""
    return spark.range(600).selectExpr(
        "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL WHEN 2 THEN 3 ELSE id END AS key"
    )


@pytest.fixture
def dimension_rows(spark):
    return spark.range(0, 600, 3).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_dimension_join_matches_plain_join(facts, dimension_rows, either_path, how):
    dimension = Dimension.measured(dimension_rows, "key")
    expected = to_multiset(facts.join(dimension_rows, "key", how))
    assert (
        to_multiset(dimension.join(facts, how))
        == to_multiset(dimension.join_scanned(facts, how))
        == expected
    )
    assert to_multiset(dimension.join_batch(facts, how)) == expected


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_batch_join_to_large_dimension_matches_plain_join(
    spark, facts, dimension_rows, how
):
    batch_df = facts.filter("key IS NULL OR key < 20")
    with session_settings(spark, {BROADCAST_BYTES: 1_000}):
        dimension = Dimension.stored(dimension_rows, "key", "dimension")
        joined_df = dimension.join_batch(batch_df, how)
        assert not dimension.is_small and "LeftSemi" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        batch_df.join(dimension_rows, "key", how)
    )


def test_find_missing_keys_matches_grouped_anti_join(facts, dimension_rows):
    df = facts.selectExpr("key", "explode(array(1, NULL, 2)) AS time")
    expected_df = df.groupBy("key").max("time").join(dimension_rows, "key", "left_anti")
    assert to_multiset(
        find_missing_keys(df, dimension_rows.union(dimension_rows), ["key"])
    ) == to_multiset(expected_df)
    assert to_multiset(expected_df)[None, 2] == 1


def test_dimension_size_is_measured_in_bytes(spark):
    narrow_df = spark.range(10).selectExpr(
        "id AS key", "struct(array('x') AS texts) AS value"
    )
    wide_df = spark.range(10).selectExpr(
        "id AS key", "struct(array(repeat('x', 5000)) AS texts) AS value"
    )
    with session_settings(spark, {BROADCAST_BYTES: 10_000}):
        assert (
            Dimension.measured(narrow_df, "key").is_small
            and Dimension.stored(narrow_df, "key", "narrow").is_small
        )
        assert (
            not Dimension.measured(wide_df, "key").is_small
            and not Dimension.stored(wide_df, "key", "wide").is_small
        )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_duplicate_hot_key_rows_are_distributed_across_tasks(spark, hot_key):
    facts_df = spark.range(60_000, numPartitions=40).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    with simulate_large_tables(spark), session_settings(
        spark, {**NO_COALESCE_CONF, HOT_KEY_ROWS: 500}
    ):
        joined_df = Dimension.measured(
            spark.range(60_000).toDF("key").distinct(), "key"
        ).join(facts_df)
        rows_per_task = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 60_000 and max(rows_per_task) < 15_000


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).selectExpr("if(id % 3 = 0, NULL, id % 7) AS time", "id")
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df, count = with_position(df, ["time", "id"])
    expected = sorted(
        df.collect(), key=lambda row: (-1 if row.time is None else row.time, row.id)
    )
    assert len(numbered_df.inputFiles()) > 1 and count == 5_000
    assert to_multiset(numbered_df) == to_multiset(
        (*row, position) for position, row in enumerate(expected, start=1)
    )


def test_changes_are_detected_across_partitions_with_tied_timestamps(spark):
    columns = [
        "if(id % 3 = 0, id % 50, NULL) AS key",
        "id div 4000 AS time",
        "id",
        "pmod(hash(id), 3) AS value",
    ]
    events_df = spark.range(5_000).selectExpr(*columns)
    last_values = {}
    expected = []
    for event in events_df.collect():
        if last_values.get(event.key) != event.value:
            expected.append((*event, last_values.get(event.key)))
        last_values[event.key] = event.value
    with session_settings(spark, NO_COALESCE_CONF):
        assert to_multiset(
            timeline.changes(events_df, "key", "time", "id", "value")
        ) == to_multiset(expected)


def test_hot_key_versioning_is_distributed_across_tasks(spark):
    columns = [
        "if(id < 3, id, if(id % 10 = 0, id div 10 % 4, 0)) AS key",
        "if(id < 3, NULL, TIMESTAMP_NTZ '2025-01-10 12:00:00' + INTERVAL 10 SECONDS * id) AS time",
        "if(id > 0 AND pmod(hash(id, 1), 2) = 0, pmod(hash(id, 2), 2), NULL) AS often",
        "if(id = 1 OR pmod(hash(id, 3), 400) = 0, pmod(hash(id, 4), 3), NULL) AS seldom",
    ]
    updates_df = spark.range(10_000).selectExpr(*columns)
    histories = {}
    for key, time, *values in updates_df.collect():
        if time is None:
            histories[key] = [(*values, time)]
        elif key in histories:
            before = histories[key][-1][:2]
            after = tuple(
                old if new is None else new for old, new in zip(before, values)
            )
            if after != before:
                histories[key].append((*after, time))
    expected = [
        (key, version, *state, states[version][-1] if version < len(states) else None)
        for key, states in histories.items()
        for version, state in enumerate(states, start=1)
    ]
    with simulate_large_tables(spark), session_settings(
        spark, NO_COALESCE_CONF
    ), recorded_tasks(spark) as tasks:
        actual = to_multiset(
            timeline.versions(updates_df, "key", "time", ["often", "seldom"])
        )
    assert actual == to_multiset(expected)
    assert max(task.received for task in tasks) < 3_000


def test_as_of_join_distributes_tied_timestamps_across_tasks(spark):
    time = "TIMESTAMP_NTZ '2025-01-10 12:00:00'"
    probes_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "1 AS key", f"{time} AS time"
    )
    events_df = spark.range(3).selectExpr(
        "1 AS key", f"{time} + INTERVAL 1 HOUR * (id - 1) AS time", "id AS event"
    )
    with simulate_large_tables(spark), session_settings(
        spark, {**NO_COALESCE_CONF, HOT_KEY_ROWS: 500}
    ):
        with recorded_tasks(spark) as tasks:
            actual = to_multiset(
                timeline.as_of_join(
                    probes_df, events_df, "key", "time", ["event"]
                ).select("latest.event")
            )
    assert actual == {(1,): 20_000}
    assert max(task.received for task in tasks) < 7_000


def test_connected_components_on_chain_star_and_random_graphs(spark, either_path):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (1_000, leaf) for leaf in range(1_001, 1_300)
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    actual = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).rows.collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(component in members for component, members in actual.items())


def test_find_chain_ends_returns_terminal_node_and_distance(spark, either_path):
    links = (
        {node: node + 1 for node in range(70)}
        | dict.fromkeys(range(100, 160), 35)
        | {200: 201}
    )
    expected = []
    for node in links:
        end, steps = node, 0
        while end in links:
            end, steps = links[end], steps + 1
        expected.append((node, links[node], end, steps))
    assert to_multiset(
        find_chain_ends(spark.createDataFrame(links.items(), "node long, next long"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("seed", [1, 64])
def test_similarity_join_finds_every_matchable_probe_in_large_blocks(
    spark, either_path, seed
):
    rng = random.Random(seed)
    threshold = Fraction(7, 10)
    token_sets = {
        set_id: frozenset(rng.sample("abcdefghijkl", rng.randint(1, 7)))
        for set_id in range(400)
    }
    probe_ids = range(150)
    stored_ids = range(150, 400)
    rows = [
        (set_id, sorted(tokens), set_id in probe_ids)
        for set_id, tokens in token_sets.items()
    ]
    rows = materialize(
        spark.createDataFrame(rows, "id long, tokens array<string>, is_probe boolean"),
        "sets",
    )

    def jaccard(left, right):
        return Fraction(
            len(token_sets[left] & token_sets[right]),
            len(token_sets[left] | token_sets[right]),
        )

    pairs = find_similar_pairs(rows, threshold).pairs.collect()
    matchable = [
        probe
        for probe in probe_ids
        if any(jaccard(probe, other) >= threshold for other in stored_ids)
    ]
    assert 20 < len(matchable) < 130
    assert sorted(row.id for row in pairs) == matchable
    assert all(
        row.partner in stored_ids
        and row.similarity == float(jaccard(row.id, row.partner)) >= 0.7
        for row in pairs
    )


def test_similarity_join_avoids_all_pairs_comparison_on_small_vocabulary(spark):
    rng = random.Random(0)
    vocabulary = {f"token{i}" for i in range(50)}
    count = 500
    stored = [set(rng.sample(sorted(vocabulary), 30)) for _ in range(count)]
    probes = [set(rng.sample(sorted(vocabulary), 30)) for _ in range(count - 100)]
    probes += [
        {*rng.sample(sorted(base), 28), *rng.sample(sorted(vocabulary - base), 2)}
        for base in stored[:100]
    ]
    rows = [
        (set_id, sorted(tokens), set_id < count)
        for set_id, tokens in enumerate(probes + stored)
    ]
    rows = materialize(
        spark.createDataFrame(rows, "id long, tokens array<string>, is_probe boolean"),
        "sets",
    )

    matches = find_similar_pairs(rows, Fraction(85, 100))

    matchable = sum(
        any(len(probe & other) >= 0.85 * len(probe | other) for other in stored)
        for probe in probes
    )
    assert matches.pairs.count() >= 0.9 * matchable >= 90
    assert matches.comparisons < 0.02 * count**2


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(200_000).selectExpr(
        "concat('agent ', id) AS key", "id < 100000 AS stored"
    )
    blocks_df = materialize(
        bloom.build_filter(keys_df.filter("stored"), "key"), "filter"
    )
    outcomes = to_multiset(
        bloom.might_contain(blocks_df, keys_df, "key", "maybe").select(
            "stored", "maybe"
        )
    )
    assert blocks_df.count() * 8 * len(blocks_df.columns) <= 4 * 100_000 + 65_536
    assert outcomes[True, True] == 100_000
    assert outcomes[False, True] < 200
