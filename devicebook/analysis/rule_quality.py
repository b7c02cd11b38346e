"""Parsing rule quality metrics and coverage gaps. Patterns are evaluated once per distinct user agent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from devicebook.analysis.hits import aggregate_agent_traffic, unrecognised
from devicebook.functions.aggregates import top_by_weight, total
from devicebook.functions.attributes import (
    clean_attribute,
    device_category,
    filled,
    flag,
)
from devicebook.functions.text import distinct_matches
from devicebook.lookup.entries import entries
from devicebook.lookup.reviews import get_latest_labels
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators.cover import greedy_cover
from devicebook.operators.joins import Dimension
from devicebook.parsing.records import FLAG_FIELDS
from devicebook.parsing.rules import TEXT_KINDS, RuleSet
from devicebook.schema import AGENT
from devicebook.sources.literals import create_literal_df
from devicebook.sources.scratch import materialize, materialize_measured


def get_rule_matches(hits: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each agent with its winning rule IDs, their captured values and its boolean flags."""
    match_cols = [
        column
        for kind, (_, detail) in TEXT_KINDS.items()
        for column in (f"{kind}_rule_id", detail)
    ]
    return rules.explain(filter_usable_agents(hits).select(AGENT).distinct()).select(
        AGENT, *match_cols, *FLAG_FIELDS
    )


def _rank_matching_rules(
    hits: DataFrame, rules: RuleSet, kinds: Iterable[str]
) -> DataFrame:
    """Return one row per agent and rule kind, with `hit_rows` and the matching `rule_ids` in priority order."""
    ids_by_kind = array(*map(rules.matching_ids, kinds)).cast("array<array<bigint>>")
    return aggregate_agent_traffic(hits).select(
        "hit_rows", explode(ids_by_kind).alias("rule_ids")
    )


def usage(hits: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count the agents each rule matches and wins, and classify the rule as live, shadowed or unused."""
    rules = RuleSet.load(rule_table)
    is_winner = col("place") == 0
    counts = (
        _rank_matching_rules(hits, rules, rules.kinds)
        .select("hit_rows", posexplode("rule_ids").alias("place", "rule_id"))
        .groupBy("rule_id")
        .agg(
            count("*").alias("agents_matched"),
            count_if(is_winner).alias("agents_won"),
            total("hit_rows", is_winner).alias("hit_rows_won"),
        )
    )
    status = (
        when(col("agents_won") > 0, "live")
        .when(col("agents_matched") > 0, "shadowed")
        .otherwise("unused")
    )
    return (
        rule_table.select("rule_id", "kind")
        .join(counts, "rule_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def find_rule_overlaps(hits: DataFrame, rules: RuleSet) -> DataFrame:
    """Count agents and rows per pair of winning and losing naming rules, showing where rule order matters."""
    loser_ids = F.slice("rule_ids", 2, size("rule_ids"))
    return (
        _rank_matching_rules(hits, rules, TEXT_KINDS)
        .select(
            get("rule_ids", 0).alias("winner_id"),
            explode(loser_ids).alias("loser_id"),
            "hit_rows",
        )
        .groupBy("winner_id", "loser_id")
        .agg(count("*").alias("agents"), F.sum("hit_rows").alias("hit_rows"))
    )


def compute_confusion_matrix(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Count agents by manual label and parsed value, for both the device category and the bot flag."""
    targets = {
        "device_category": ("category_label", rules.category()),
        "is_bot": ("bot_label", rules.matches("bot")),
    }
    comparisons = [
        struct(
            lit(attribute).alias("attribute"),
            col(label_col).cast("string").alias("label"),
            parsed.cast("string").alias("parsed"),
        )
        for attribute, (label_col, parsed) in targets.items()
    ]
    return (
        get_latest_labels(filter_usable_agents(reviews))
        .select(inline(array(*comparisons)))
        .filter(isnotnull("label"))
        .groupBy("attribute", "label", "parsed")
        .agg(count("*").alias("agents"))
        .withColumn(
            "label_share",
            col("agents")
            / F.sum("agents").over(Window.partitionBy("attribute", "label")),
        )
    )


def compute_reparse_impact(
    lookup: DataFrame, hits: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return the attribute changes that reparsing the lookup would make, with affected agent and row counts."""
    parsed = {
        "device_browser": rules.name("browser"),
        "device_os": rules.name("os"),
        "device_brand": rules.name("device"),
        "device_category": rules.category(),
    }
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            filled(name).alias("old_value"),
            value.alias("new_value"),
        )
        for name, value in parsed.items()
    ]
    return (
        entries(filter_usable_agents(lookup))
        .join(aggregate_agent_traffic(hits), AGENT, "left")
        .select("hit_rows", inline(array(*comparisons)))
        .filter("old_value != new_value")
        .groupBy("attribute", "old_value", "new_value")
        .agg(count("*").alias("agents"), total("hit_rows").alias("hit_rows"))
    )


def get_top_unrecognised_agents(
    hits: DataFrame, rules: RuleSet, top_n: int = 100
) -> DataFrame:
    """Return the highest-traffic agents that match no browser rule, with their share of unrecognised traffic."""
    traffic = aggregate_agent_traffic(
        hits,
        count_distinct("visitor_id").alias("visitors"),
        F.max("received_at").alias("last_received"),
    )
    candidates, total_rows = materialize_measured(
        unrecognised(traffic, rules), "unrecognised", total("hit_rows")
    )
    sort_order = [desc("hit_rows"), asc(AGENT)]
    return (
        candidates.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("rank"),
            *candidates.columns,
            try_divide("hit_rows", lit(total_rows)).alias("unparsed_share"),
        )
    )


def find_coverage_gap_tokens(
    hits: DataFrame, rules: RuleSet, max_tokens: int = 10
) -> DataFrame:
    """Greedily select the product names, absent from recognised agents, that cover the most unrecognised traffic."""
    agents = aggregate_agent_traffic(hits).select(
        monotonically_increasing_id().alias("agent_no"),
        col("hit_rows").alias("weight"),
        distinct_matches(AGENT, "(?<![A-Za-z])[A-Za-z]++(?=/[0-9])").alias("tokens"),
        rules.matches("browser").alias("recognised"),
    )
    agents, remaining_weight = materialize_measured(
        agents, "agent_tokens", total("weight", ~col("recognised"))
    )
    tokens = agents.withColumn("token", explode("tokens")).drop("tokens")
    eligible = (
        tokens.groupBy("token")
        .agg(F.max("recognised").alias("taken"))
        .filter("NOT taken")
        .select("token")
    )
    uncovered = (
        Dimension.stored(eligible, "token", "eligible_tokens")
        .join(tokens.filter("NOT recognised"), "left_semi")
        .groupBy("agent_no", "weight")
        .agg(collect_list("token").alias("tokens"))
    )
    rows = []
    for round_no, selection in enumerate(
        greedy_cover(materialize(uncovered, "uncovered"), max_tokens), start=1
    ):
        remaining_weight -= selection.weight
        rows.append(
            (
                round_no,
                selection.token,
                selection.items,
                selection.weight,
                remaining_weight,
            )
        )
    schema = "round_no int, token string, agents bigint, hit_rows bigint, hit_rows_left bigint"
    return create_literal_df(hits.sparkSession, rows, schema)


def build_name_crosswalk(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Map each rule-derived attribute value to an external parser's most frequent value for the same agents."""
    responses = (
        filter_usable_agents(records)
        .dropna("all", subset=records.drop(AGENT).columns)
        .distinct()
    )
    exprs = {
        **{
            kind: (rules.name(kind), clean_attribute(field))
            for kind, (field, _) in TEXT_KINDS.items()
        },
        "category": (
            rules.category(),
            device_category(*map(flag, ("is_mobile", "is_tablet", "is_pc", "is_bot"))),
        ),
        "touch": (
            rules.matches("touch").cast("string"),
            flag("is_touch_capable").cast("string"),
        ),
        "bot": (rules.matches("bot").cast("string"), flag("is_bot").cast("string")),
    }
    comparisons = [
        struct(lit(name), rule_col.alias("ours"), parser_col.alias("its"))
        for name, (rule_col, parser_col) in exprs.items()
    ]
    pairs = responses.select(inline(array(*comparisons))).toDF(
        "attribute", "rule_value", "parser_value"
    )
    return (
        pairs.groupBy(*pairs.columns)
        .count()
        .groupBy("attribute", "rule_value")
        .agg(
            total("count").alias("replies"),
            total("count", col("parser_value") == col("rule_value")).alias(
                "equal_replies"
            ),
            top_by_weight("parser_value", "count").alias("parser_value"),
            (F.max("count") / F.sum("count")).alias("parser_share"),
        )
    )
