"""Test sessionization edge cases and shuffle volume. All user agents are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import length, lit

from devicebook.operators import keys
from devicebook.plans import journeys, journeys_sql
from devicebook.session import HOT_KEY_ROWS
from tests import made_up
from tests.made_up import TICK, entry, hit
from tests.support import (
    simulate_large_tables,
    to_multiset,
    get_query_plan,
    recorded_tasks,
    run_duckdb_sql,
    session_settings,
)

NOON = datetime(2025, 1, 10, 12)
MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_sessions_distinguish_agents_and_deduplicate_hits(
    spark, tmp_path, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(keys, "_hashed", length)
    at_timeout = NOON + 30 * MINUTE
    after_timeout = NOON + 60 * MINUTE + TICK
    hits = [
        *[hit(1, "Wren", NOON, visitor_id=1)] * 2,
        hit(1, "Lark", at_timeout, visitor_id=9),
        hit(2, "Lark", NOON, visitor_id=1),
        hit(3, None, at_timeout, visitor_id=1),
        hit(4, None, after_timeout, visitor_id=1),
        hit(5, "", NOON, visitor_id=2),
        hit(6, "Lark", NOON, visitor_id=3),
        hit(7, "Wren", None, visitor_id=3),
        hit(8, "Wren", NOON, visitor_id=None),
        hit(8, "Wren", at_timeout, visitor_id=3),
    ]
    lookup_values = [
        ("Wren", at_timeout, "Mobile"),
        ("Wren", NOON, "Bot"),
        ("Rook", NOON, "Bot"),
        (None, NOON, "Bot"),
    ]
    lookup = [
        entry(agent, timestamp, device_category=category)
        for agent, timestamp, category in [*lookup_values, ("", None, "Tablet")]
    ]
    with simulate_large_tables(spark):
        sessions_df = journeys.device_sessions(
            spark,
            made_up.write_input_tables(tmp_path, page_hits=hits, agent_lookup=lookup),
        )
        assert to_multiset(sessions_df.drop("device_browser", "is_bot")) == to_multiset(
            [
                (1, NOON, at_timeout, 3, 2, "Mobile"),
                (1, after_timeout, after_timeout, 1, 0, "Unknown"),
                (2, NOON, NOON, 1, 1, "Tablet"),
                (3, NOON, NOON, 1, 1, "Unknown"),
            ]
        )


def test_original_keys_are_preserved_on_cross_table_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(keys, "_hashed", length)
    dfs = [spark.range(1).select(lit(agent).alias("key")) for agent in ("Wren", "Lark")]
    assert [df.first().key for df in keys.with_hashed_keys("key", *dfs)] == [
        "Wren",
        "Lark",
    ]


def test_user_agent_strings_are_shuffled_once(spark, tmp_path):
    agents = [random.Random(seed).randbytes(1_000).hex() for seed in range(1_000)]
    hits = [hit(i, agent, NOON, visitor_id=i) for i, agent in enumerate(agents)]
    with simulate_large_tables(spark), recorded_tasks(spark) as tasks:
        sessions = journeys.device_sessions(
            spark, made_up.write_input_tables(tmp_path, page_hits=hits)
        ).collect()
    assert len(sessions) == len(hits)
    assert sum(task.sent_bytes for task in tasks) < 1.5 * sum(map(len, agents))


def test_spans_of_non_skewed_visitors_are_shuffled_once(spark, tmp_path):
    hits = [hit(i, "Wren", NOON + i * MINUTE, visitor_id=i % 50) for i in range(200)]
    with simulate_large_tables(spark):
        plan = get_query_plan(
            journeys.device_sessions(
                spark, made_up.write_input_tables(tmp_path, page_hits=hits)
            )
        )
    assert plan.count("Exchange hashpartitioning(visitor_id") == 1


def test_hot_visitor_key_with_many_distinct_agents_does_not_skew_tasks(spark, tmp_path):
    def get_event_time(i):
        return NOON + (i + i // 1_000 * 30) * MINUTE

    visitor_ids = [0 if i % 5 else i // 20 for i in range(6_000)]
    hits = [
        hit(i, f"agent {i}", get_event_time(i), visitor_id=visitor_id)
        for i, visitor_id in enumerate(visitor_ids)
    ]
    input_dir = made_up.write_input_tables(tmp_path, page_hits=hits)
    settings = {
        HOT_KEY_ROWS: 500,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with simulate_large_tables(spark), session_settings(
        spark, settings
    ), recorded_tasks(spark) as tasks:
        actual = to_multiset(journeys.device_sessions(spark, input_dir))
    assert actual == to_multiset(
        run_duckdb_sql(input_dir, journeys_sql.DEVICE_SESSIONS)[1]
    )
    assert max(task.received for task in tasks) < 2_000
