"""Jobs for developing and debugging user agent parsing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devicebook.analysis import agent_text, rule_quality
from devicebook.plans import shop
from devicebook.sources.datasets import read_table, read_tables


def agent_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each user agent is parsed, to trace an incorrect attribute back to its rule.

    Returns one row per non-blank user agent with the winning browser, OS and device rules, their captured values,
    and the five boolean flags. Values are not normalised, so fields that no rule sets are null.
    """
    return rule_quality.get_rule_matches(
        read_table(spark, data_dir, "page_hits"), shop.rules(spark, data_dir)
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rule matches and wins, to identify rules that can be removed.

    Returns one row per rule. `status` is 'live' if the rule wins for any user agent, 'shadowed' if it matches but
    never wins, and 'unused' otherwise.
    """
    return rule_quality.usage(*read_tables(spark, data_dir, "page_hits", "agent_rules"))


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping browser, OS and device rules, for review before changing their priorities.

    Returns one row per pair of rules of the same kind (`winner_id`, `loser_id`) that match the same user agent,
    with user agent and hit row counts.
    """
    return rule_quality.find_rule_overlaps(
        read_table(spark, data_dir, "page_hits"), shop.rules(spark, data_dir)
    )


def rule_accuracy_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the parsed device category and bot flag with manual review labels.

    Returns two confusion matrices: one row per `attribute`, `label` and `parsed` value, with the user agent count
    and its share of the label's total.
    """
    reviews_df = read_table(spark, data_dir, "agent_reviews")
    return rule_quality.compute_confusion_matrix(
        reviews_df, shop.rules(spark, data_dir)
    )


def parser_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each value produced by the rules to the external parser's equivalent, before migrating off that parser.

    Returns one row per attribute and value with the number of distinct parser responses, the number that agree
    with the rules, and the parser's most frequent value and its share.
    """
    return rule_quality.build_name_crosswalk(
        read_table(spark, data_dir, "parser_records"), shop.rules(spark, data_dir)
    )


def lookup_reparse_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that reparsing the lookup's user agents would make.

    Returns one row per attribute (browser, OS, brand or category) and change from `old_value` to `new_value`,
    with the number of user agents and hit rows affected.
    """
    tables = read_tables(spark, data_dir, "agent_lookup", "page_hits")
    return rule_quality.compute_reparse_impact(*tables, shop.rules(spark, data_dir))


def unparsed_agents_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 user agents by traffic that match no browser rule, to prioritise new rules.

    Each row has the rank, hit row and visitor counts, last received time, and share of all unrecognised traffic.
    """
    return rule_quality.get_top_unrecognised_agents(
        read_table(spark, data_dir, "page_hits"), shop.rules(spark, data_dir)
    )


def rule_gap_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten product names for which new browser rules would cover the most unrecognised traffic.

    Returns one row per name in selection order, with the additional user agents and hit rows it covers and the
    rows still uncovered. Names that also appear in recognised user agents are excluded.
    """
    return rule_quality.find_coverage_gap_tokens(
        read_table(spark, data_dir, "page_hits"), shop.rules(spark, data_dir)
    )


def agent_product_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in user agents' `product/version` tokens, to profile traffic without parsing rules.

    Returns one row per product with user agent, hit row and distinct version counts and the first received time.
    """
    return agent_text.count_products(read_table(spark, data_dir, "page_hits"))


def agent_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user agents that differ only in their numbers, since a few such patterns dominate the lookup.

    Returns one row per pattern (`shape`) with user agent and hit row counts, the most frequent user agent, and
    the first and last received times.
    """
    return agent_text.shapes(read_table(spark, data_dir, "page_hits"))


def agent_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user agents that differ only in case, whitespace, quoting or plus-encoding to a canonical spelling.

    The lookup treats these variants as distinct keys. Returns one row per user agent that has variants, with the
    most frequent spelling as `usual_agent`.
    """
    return agent_text.find_spelling_variants(read_table(spark, data_dir, "page_hits"))


def similar_known_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match user agents missing from the lookup to known ones, for fallback attributes until they are parsed.

    Returns one row per missing user agent that shares at least 85% of its tokens with a `known_agent`, along with
    their Jaccard `similarity`.
    """
    return agent_text.find_similar_agents(
        *read_tables(spark, data_dir, "page_hits", "agent_lookup")
    )
