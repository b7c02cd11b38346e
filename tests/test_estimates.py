"""Tests that approximate results and samples stay within their documented bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

from devicebook.plans import estimates, monitoring
from devicebook.plans.shared_sql import DEDUPLICATED_LOOKUP, filled
from tests import made_up
from tests.support import (
    to_multiset,
    is_usable,
    read_input_rows,
    run_duckdb_sql,
    count_hits_by_agent,
)


def get_categories_by_agent(data_dir):
    return dict(
        run_duckdb_sql(
            data_dir,
            f"SELECT user_agent, {filled('device_category')} FROM {DEDUPLICATED_LOOKUP}",
        )[1]
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    hits_by_date = defaultdict(list)
    for row in read_input_rows(data_dir, "page_hits"):
        hits_by_date[row["partition_date"]].append(row)
    results = estimates.approx_distinct_agents(spark, data_dir).collect()
    assert sorted(result.partition_date for result in results) == sorted(
        hits_by_date.keys() - {None}
    )
    for result in results:
        assert result.hit_rows == len(hits_by_date[result.partition_date])
        for metric, column in (("agents", "user_agent"), ("visitors", "visitor_id")):
            for suffix, window_days in (("", 1), ("_7d", 7)):
                rows = [
                    row
                    for offset in range(window_days)
                    for row in hits_by_date[
                        result.partition_date - timedelta(days=offset)
                    ]
                ]
                exact_count = len({row[column] for row in rows} - {None})
                assert abs(result[metric + suffix] - exact_count) <= 0.05 * exact_count


def test_heavy_hitter_agents_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["user_agent"]
        for row in read_input_rows(data_dir, "page_hits")
        if row["user_agent"] is not None
    )
    expected = [
        (agent, hit_count, counts.total())
        for agent, hit_count in counts.items()
        if hit_count * 200 >= counts.total()
    ]
    assert to_multiset(estimates.approx_heavy_agents(spark, data_dir)) == to_multiset(
        expected
    )


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    categories = get_categories_by_agent(data_dir)
    delays = defaultdict(list)
    for row in read_input_rows(data_dir, "page_hits"):
        if row["event_ts"]:
            delay = (row["received_at"] - row["event_ts"]).total_seconds()
            delays[categories.get(row["user_agent"], "Unknown")].append(delay)
    results = estimates.approx_arrival_delay(spark, data_dir).collect()
    assert to_multiset(result[:2] for result in results) == to_multiset(
        (category, len(values)) for category, values in delays.items()
    )
    for result in results:
        values = sorted(delays[result.device_category])
        for column, per_mille in (("p50", 500), ("p90", 900), ("p99", 990)):
            lower_bound, upper_bound = (
                values[-(-(per_mille + error) * len(values) // 1000) - 1]
                for error in (-2, 2)
            )
            assert lower_bound <= result[column] <= upper_bound


def test_known_agent_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    known_agents = {
        row["user_agent"] for row in read_input_rows(data_dir, "agent_lookup")
    }
    results = estimates.approx_known_agent_filter(spark, data_dir).collect()
    assert sorted(agent for agent, _ in results) == sorted(
        count_hits_by_agent(data_dir)
    )
    assert all(is_match is True for agent, is_match in results if agent in known_agents)
    unknown_agent_matches = [
        is_match for agent, is_match in results if agent not in known_agents
    ]
    assert sum(unknown_agent_matches) <= 0.01 * len(unknown_agent_matches)


def test_known_agent_filter_matches_nothing_for_empty_lookup(spark, tmp_path):
    input_dir = made_up.write_input_tables(
        tmp_path, page_hits=[made_up.hit(1, "Wren/1", None)]
    )
    assert to_multiset(
        estimates.approx_known_agent_filter(spark, input_dir)
    ) == to_multiset([("Wren/1", False)])


def test_review_sample_selects_up_to_100_unreviewed_agents_per_category(
    spark, data_dir
):
    reviewed_agents = {
        row["user_agent"] for row in read_input_rows(data_dir, "agent_reviews")
    }
    population = {
        agent: category
        for agent, category in get_categories_by_agent(data_dir).items()
        if is_usable(agent) and agent not in reviewed_agents
    }
    category_sizes = Counter(population.values())
    sample = monitoring.agent_review_sample(spark, data_dir).collect()
    assert len({row.user_agent for row in sample}) == len(sample)
    assert all(
        population[agent] == category and size == category_sizes[category]
        for agent, category, size in sample
    )
    assert Counter(row.device_category for row in sample) == {
        category: min(size, 100) for category, size in category_sizes.items()
    }


def test_review_sample_is_uniform_and_ignores_row_order_and_duplicates(spark, tmp_path):
    rows = [made_up.entry(f"agent {i:04}", None) for i in range(1_000)]
    baseline_df = monitoring.agent_review_sample(
        spark, made_up.write_input_tables(tmp_path / "a", agent_lookup=rows)
    )
    reordered_dir = made_up.write_input_tables(
        tmp_path / "b", agent_lookup=rows[::-1] + rows[:500] * 5
    )
    assert to_multiset(baseline_df) == to_multiset(
        monitoring.agent_review_sample(spark, reordered_dir)
    )
    assert 35 <= baseline_df.filter("user_agent < 'agent 0500'").count() <= 65
