"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

from devicebook.plans import journeys, maintenance, monitoring, rules
from tests import made_up
from tests.made_up import entry, hit
from tests.support import to_multiset


def january_timestamp(day):
    return datetime(2025, 1, day, 12)


def make_browser_rules(*patterns):
    return [
        {
            "rule_id": rule_id,
            "kind": "browser",
            "priority": rule_id,
            "pattern": pattern,
            "label": pattern,
        }
        for rule_id, pattern in enumerate(patterns, start=1)
    ]


def test_future_partition_does_not_hide_watermark_stalling_agents(spark, tmp_path):
    ingestion_fields = {
        "received_at": january_timestamp(11),
        "partition_date": date(2025, 1, 11),
    }
    hits = [
        hit(1, "on time", january_timestamp(11)),
        hit(2, "ahead", january_timestamp(14), **ingestion_fields),
        hit(3, "ahead", january_timestamp(13), **ingestion_fields),
        hit(4, "known", january_timestamp(20), **ingestion_fields),
        hit(
            5,
            "filed ahead",
            datetime(2038, 1, 11),
            received_at=january_timestamp(11),
            partition_date=date(2038, 1, 11),
        ),
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, agent_lookup=[entry("known", january_timestamp(10))]
    )
    expected = [
        ("ahead", january_timestamp(14), 2, 3),
        ("filed ahead", datetime(2038, 1, 11), 1, 13 * 365 + 3),
    ]
    assert to_multiset(
        monitoring.watermark_stalling_agents(spark, input_dir)
    ) == to_multiset(expected)


def test_rule_overlaps_pair_highest_priority_match_with_all_other_matches(
    spark, tmp_path
):
    agents = ["Wren Lark Rook", "Wren Lark Rook", "Wren Lark", "Lark Rook", "Rook"]
    hits = [
        hit(hit_id, agent, january_timestamp(1)) for hit_id, agent in enumerate(agents)
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, agent_rules=make_browser_rules("Wren", "Lark", "Rook")
    )
    expected = [(1, 2, 2, 3), (1, 3, 1, 2), (2, 3, 1, 1)]
    assert to_multiset(rules.rule_overlaps(spark, input_dir)) == to_multiset(expected)


def test_label_history_adds_version_only_when_review_changes_labels(spark, tmp_path):
    labels = [
        (2, True, None),
        (2, False, None),
        (3, None, "Bot"),
        (4, False, "Bot"),
        (5, True, "Mobile"),
    ]
    reviews = [
        {
            "review_id": review_id,
            "user_agent": agent,
            "reviewed_at": january_timestamp(day),
            "bot_label": is_bot,
            "category_label": category,
        }
        for agent in ("Wren", "never stored")
        for review_id, (day, is_bot, category) in enumerate(labels)
    ]
    lookup = [entry("Wren", january_timestamp(1), is_bot=False, device_category=None)]
    input_dir = made_up.write_input_tables(
        tmp_path, agent_lookup=lookup, agent_reviews=reviews
    )
    assert sorted(
        row[1:] for row in maintenance.lookup_label_history(spark, input_dir).collect()
    ) == [
        (1, False, None, None, january_timestamp(3)),
        (2, False, "Bot", january_timestamp(3), january_timestamp(5)),
        (3, True, "Mobile", january_timestamp(5), None),
    ]


def test_retention_cohorts_include_weeks_without_visitors(spark, tmp_path):
    visits = [(1, "phone", 6), (2, "phone", 12), (1, "other", 20), (2, "crawler", 27)]
    hits = [
        hit(hit_id, agent, january_timestamp(day), visitor_id=visitor_id)
        for hit_id, (visitor_id, agent, day) in enumerate(visits)
    ]
    lookup = [
        entry("phone", None, device_category="Mobile"),
        entry("crawler", None, is_bot=True),
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=hits, agent_lookup=lookup
    )
    cohorts_df = journeys.device_retention_cohorts(spark, input_dir)
    expected_weeks = [(0, 2, 2, 1.0), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]
    assert to_multiset(cohorts_df) == to_multiset(
        (date(2025, 1, 6), "Mobile", *week) for week in expected_weeks
    )
