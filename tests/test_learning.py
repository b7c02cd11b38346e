"""Tests for the ML jobs, evaluated on held-out labels."""

import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from devicebook.plans import learning, refresh
from devicebook.schema import CATEGORIES
from tests import made_up
from tests.support import (
    to_multiset,
    read_input_rows,
    count_hits_by_agent,
    find_unrecognised_agents,
)

CLASSIFIERS = {
    "text": (learning.learn_bot_from_text, "bot_label", "bot_score"),
    "behaviour": (learning.learn_bot_from_behaviour, "bot_label", "bot_score"),
    "category": (learning.learn_device_category, "category_label", "confidence"),
}


def get_labels_by_agent(data_dir, column):
    """Map each labelled agent to the (split, label) of its latest valid review."""
    reviews = sorted(
        read_input_rows(data_dir, "agent_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    return {
        row["user_agent"]: (
            "train" if row["reviewed_at"] < learning.TEST_FROM else "test",
            row[column],
        )
        for row in reviews
        if row[column] in (True, False, *CATEGORIES)
    }


def held_out(spark, data_dir, name):
    job, column, _ = CLASSIFIERS[name]
    labels = get_labels_by_agent(data_dir, column)
    return [
        (row, labels[row.user_agent][1])
        for row in job(spark, data_dir).collect()
        if row.split == "test"
    ]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_returns_split_and_probability_per_agent(spark, data_dir, name):
    job, label_col, score_col = CLASSIFIERS[name]
    labels = get_labels_by_agent(data_dir, label_col)
    rows = job(spark, data_dir).collect()
    expected = [
        (agent, labels.get(agent, ["unlabelled"])[0])
        for agent in count_hits_by_agent(data_dir)
    ]
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert all(0 <= row[score_col] <= 1 for row in rows)


@pytest.mark.parametrize(("name", "least_area"), [("text", 0.70), ("behaviour", 0.85)])
def test_bot_classifier_meets_minimum_auc(spark, shop_dir, name, least_area):
    rows = held_out(spark, shop_dir, name)
    bot_scores, human_scores = (
        [row.bot_score for row, label in rows if label is is_bot]
        for is_bot in (True, False)
    )
    u_statistic = sum(
        (bot > human) + (bot == human) / 2
        for bot in bot_scores
        for human in human_scores
    )
    assert u_statistic / (len(bot_scores) * len(human_scores)) >= least_area


def test_category_classifier_meets_minimum_accuracy(spark, shop_dir):
    rows = held_out(spark, shop_dir, "category")
    assert (
        sum(row.predicted_category == label for row, label in rows)
        >= 0.88 * len(rows)
        > 40
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir, tmp_path, name):
    job, label_col, score_col = CLASSIFIERS[name]
    tables = made_up.generate_edge_case_tables()
    labels = get_labels_by_agent(awkward_dir, label_col)
    for review in tables["agent_reviews"]:
        if labels.get(review["user_agent"], [None])[0] == "test" and review[
            label_col
        ] in (True, False, *CATEGORIES):
            review[label_col] = (
                "Tablet" if label_col == "category_label" else not review[label_col]
            )
    before, after = (
        dict(job(spark, input_dir).select("user_agent", score_col).collect())
        for input_dir in (awkward_dir, made_up.write_input_tables(tmp_path, **tables))
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_classifiers_return_defaults_without_training_data(spark, tmp_path):
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=[made_up.hit(1, "Wren/1", None)]
    )
    assert (
        learning.learn_device_category(spark, input_dir).first().predicted_category
        == "Unknown"
    )
    assert learning.learn_bot_from_behaviour(spark, input_dir).first().bot_score == 0.5


def spread(token_sets):
    """Return the sum of squared distances from binary token vectors to their centroid."""
    counts = Counter(token for tokens in token_sets for token in tokens)
    return sum(count - count * count / len(token_sets) for count in counts.values())


def test_clusters_have_low_variance_and_one_example_each(spark, data_dir):
    rows = learning.learn_unparsed_agent_clusters(spark, data_dir).collect()
    hit_counts = count_hits_by_agent(data_dir)
    tokens = {
        row.user_agent: frozenset(
            map(str.lower, re.findall("[A-Za-z]+", row.user_agent))
        )
        for row in rows
    }
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_no].append(row.user_agent)
    examples = {
        min(agents, key=lambda agent: (-hit_counts[agent], agent))
        for agents in clusters.values()
    }
    expected = [
        (agent, hit_counts[agent], agent in examples)
        for agent in find_unrecognised_agents(data_dir)
    ]

    assert to_multiset(
        (row.user_agent, row.hit_rows, row.is_example) for row in rows
    ) == to_multiset(expected)
    assert set(clusters) <= set(range(1, 21))
    assert len({(tokens[row.user_agent], row.cluster_no) for row in rows}) == len(
        set(tokens.values())
    )
    within_cluster_sse = sum(
        spread([tokens[agent] for agent in agents]) for agents in clusters.values()
    )
    assert within_cluster_sse <= 0.6 * spread(tokens.values())


@pytest.mark.parametrize(
    "families", [["-"], ["Wren"], ["Wren", "Lark Kit", "Finch", "-"]]
)
def test_one_cluster_per_family_when_fewer_families_than_clusters(
    spark, tmp_path, families
):
    agents = [f"{family}/{version}" for family in families for version in range(30)]
    hits = [made_up.hit(i, agent, None) for i, agent in enumerate(agents)]
    rows = learning.learn_unparsed_agent_clusters(
        spark, made_up.write_input_tables(tmp_path, page_hits=hits)
    ).collect()
    clusters = {(row.user_agent.partition("/")[0], row.cluster_no) for row in rows}
    assert (
        len(clusters)
        == len({cluster_no for _, cluster_no in clusters})
        == len(families)
    )


def test_proposed_rules_have_unique_ids_and_accurate_coverage_gains(spark, data_dir):
    existing_rules = read_input_rows(data_dir, "agent_rules")
    hit_counts = count_hits_by_agent(data_dir)
    proposals = learning.learn_parse_rules(spark, data_dir).collect()
    ids = [rule["rule_id"] for rule in existing_rules + proposals]
    assert len(set(ids)) == len(ids)
    unrecognised = find_unrecognised_agents(data_dir)
    for rule in proposals:
        if rule.kind == "browser":
            matched = [
                agent
                for agent in unrecognised
                if re.search(rule.pattern.replace(r"\p{L}", ""), agent)
            ]
            assert (rule.agents_gained, rule.hit_rows_gained) == (
                len(matched),
                sum(map(hit_counts.get, matched)),
            )


def test_rule_is_not_proposed_if_it_misclassifies_affected_agents(spark, tmp_path):
    records = [
        {"user_agent": f"{product}/{version} ({device})", "is_mobile": is_mobile}
        for product, device, is_mobile, agent_count in [
            ("Chat", "Phone", True, 95),
            ("Chat", "Odd handset", True, 2),
            ("Chat", "Slab", False, 3),
            ("Dialler", "Odd handset", True, 2),
        ]
        for version in range(agent_count)
    ]
    input_dir = made_up.write_input_tables(
        tmp_path, parser_records=records, agent_rules=made_up.RULES
    )
    [proposal] = learning.learn_parse_rules(spark, input_dir).collect()
    assert proposal.kind == "mobile" and "Dialler" in proposal.pattern


def test_proposed_rules_match_external_parser_on_held_out_agents(
    spark, tables_root, tmp_path
):
    source_dir = os.path.join(tables_root, "sf0.1")
    rules = read_input_rows(source_dir, "agent_rules")
    splits = defaultdict(list)
    for record in read_input_rows(source_dir, "parser_records"):
        splits[zlib.crc32(str(record["user_agent"]).encode()) % 3 == 0].append(record)
    hits = [
        made_up.hit(i, record["user_agent"], None)
        for i, record in enumerate(splits[True])
    ]
    train_dir = made_up.write_input_tables(
        tmp_path / "a", parser_records=splits[False], agent_rules=rules, page_hits=hits
    )
    proposals = [
        rule.asDict() for rule in learning.learn_parse_rules(spark, train_dir).collect()
    ]
    extended_dir = made_up.write_input_tables(
        tmp_path / "b", agent_rules=rules + proposals, page_hits=hits
    )
    before, after = (
        {
            row.user_agent: row
            for row in refresh.lookup_full_refresh(spark, input_dir).collect()
        }
        for input_dir in (train_dir, extended_dir)
    )

    for attribute, field in (
        ("device_browser", "browser_family"),
        ("device_brand", "brand"),
    ):
        assert all(
            row[attribute] in ("Unknown", after[agent][attribute])
            for agent, row in before.items()
        )
        outcomes = Counter()
        for record in splits[True]:
            agent, label = record["user_agent"], (record[field] or "").strip()
            has_label = label not in ("", "Other", "None", "nan", "n/a")
            if agent in before and before[agent][attribute] == "Unknown" and has_label:
                outcomes[
                    {label: "right", "Unknown": "missed"}.get(
                        after[agent][attribute], "wrong"
                    )
                ] += 1
        assert outcomes["right"] >= 0.7 * outcomes.total() > 30
        assert outcomes["wrong"] <= 0.02 * outcomes.total()
