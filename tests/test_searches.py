"""Test graph and token-set search jobs against brute-force reference implementations."""

import re
from collections import Counter, defaultdict

from devicebook.plans import journeys, rules
from tests.support import (
    to_multiset,
    reference_connected_components,
    read_input_rows,
    count_hits_by_agent,
    find_unrecognised_agents,
)


def test_person_groups_match_connected_components(spark, data_dir):
    rows = [
        (row["visitor_id"], row["account_id"], row["user_agent"])
        for row in read_input_rows(data_dir, "page_hits")
    ]
    for row in read_input_rows(data_dir, "tracked_actions"):
        rows.append(
            (row["visitor_id"], row["account_id"], (row["context"] or {}).get("agent"))
        )
    agents_by_visitor, edges = defaultdict(set), []
    for visitor_id, account_id, agent in rows:
        if visitor_id is not None:
            agents_by_visitor[visitor_id].add(agent)
            edges.append(
                (
                    ("visitor", visitor_id),
                    (
                        ("visitor", visitor_id)
                        if account_id is None
                        else ("account", account_id)
                    ),
                )
            )
    expected = []
    for component in reference_connected_components(edges):
        visitor_ids = [
            node_id for node_type, node_id in component if node_type == "visitor"
        ]
        distinct_agents = set().union(
            *(agents_by_visitor[visitor_id] for visitor_id in visitor_ids)
        ) - {None}
        group_summary = (
            min(visitor_ids),
            len(visitor_ids),
            len(component) - len(visitor_ids),
            len(distinct_agents),
        )
        expected += [(visitor_id, *group_summary) for visitor_id in visitor_ids]
    assert to_multiset(journeys.person_device_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_gap_tokens_match_greedy_set_cover(spark, data_dir):
    hit_counts, uncovered = count_hits_by_agent(data_dir), find_unrecognised_agents(
        data_dir
    )
    tokens = {
        agent: set(re.findall(r"([A-Za-z]+)/[0-9]", agent)) for agent in hit_counts
    }
    excluded_tokens = set().union(
        *(tokens[agent] for agent in hit_counts.keys() - uncovered)
    )
    expected = []
    while len(expected) < 10:
        gains = Counter()
        for agent in uncovered:
            gains.update(
                dict.fromkeys(tokens[agent] - excluded_tokens, hit_counts[agent])
            )
        if not gains:
            break
        best_token = min(gains, key=lambda token: (-gains[token], token))
        covered = {agent for agent in uncovered if best_token in tokens[agent]}
        uncovered -= covered
        expected.append(
            (
                len(expected) + 1,
                best_token,
                len(covered),
                gains[best_token],
                sum(map(hit_counts.get, uncovered)),
            )
        )
    assert to_multiset(rules.rule_gap_tokens(spark, data_dir)) == to_multiset(expected)


def test_similarity_search_matches_every_unknown_agent_meeting_threshold(
    spark, data_dir
):
    known_agents = {
        row["user_agent"] for row in read_input_rows(data_dir, "agent_lookup")
    } - {None}
    unknown_agents = count_hits_by_agent(data_dir).keys() - known_agents
    tokens = {
        agent: set(re.findall(r"[A-Za-z0-9.]+", agent))
        for agent in known_agents | unknown_agents
    }

    def jaccard_similarity(left, right):
        return len(tokens[left] & tokens[right]) / max(
            1, len(tokens[left] | tokens[right])
        )

    matches = rules.similar_known_agent(spark, data_dir).collect()
    expected_agents = [
        agent
        for agent in unknown_agents
        if any(
            jaccard_similarity(agent, candidate) >= 0.85 for candidate in known_agents
        )
    ]
    assert sorted(row.user_agent for row in matches) == sorted(expected_agents)
    for agent, matched_agent, score in matches:
        assert (
            matched_agent in known_agents
            and score == jaccard_similarity(agent, matched_agent) >= 0.85
        )
