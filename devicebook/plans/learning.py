"""Machine learning jobs based on manual labels, traffic and external parser output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from devicebook.learning import behaviour, clusters, rule_proposals, text_models
from devicebook.plans import shop
from devicebook.sources.datasets import read_table, read_tables

# Labels assigned at or after this cutoff are held out for testing.
TEST_FROM = datetime(2025, 3, 24)


def learn_bot_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bot scores from the user agent string alone, which also detects bots that no rule matches.

    Returns one row per usable agent, with its `split` (train, test or unlabelled), its `bot_score` from 0 to 1,
    and whether the score is at least 0.5.
    """
    return text_models.bot_scores(
        *read_tables(spark, data_dir, "page_hits", "agent_reviews"), TEST_FROM
    )


def learn_bot_from_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bot scores from traffic features alone, which detects scrapers that spoof a browser's user agent.

    Returns one row per usable agent, with its `split` (train, test or unlabelled) and its `bot_score` from 0 to 1.
    """
    return behaviour.predict_bot_scores(
        *read_tables(spark, data_dir, "page_hits", "agent_reviews"), TEST_FROM
    )


def learn_device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the device category from the user agent string, as a fallback when the rules cannot classify it.

    Returns one row per usable agent, with its `split` (train, test or unlabelled), the `predicted_category` and
    its probability.
    """
    return text_models.categories(
        *read_tables(spark, data_dir, "page_hits", "agent_reviews"), TEST_FROM
    )


def learn_unparsed_agent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents that match no browser rule into at most 20 clusters, so that one rule can cover each cluster.

    Returns one row per unmatched agent, with its `cluster_no` and row count. `is_example` marks the agent with
    the most traffic in each cluster.
    """
    return clusters.cluster_unrecognised_agents(
        read_table(spark, data_dir, "page_hits"), shop.rules(spark, data_dir)
    )


def learn_parse_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rules for agents that an external parser recognises but the current rules do not match.

    Returns one row per proposal, with the rule table's five columns, the supporting evidence, and the additional
    agents and rows it would cover.
    """
    return rule_proposals.propose_rules(
        *read_tables(spark, data_dir, "parser_records", "agent_rules", "page_hits")
    )
