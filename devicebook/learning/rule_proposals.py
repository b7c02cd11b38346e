"""Propose new parsing rules from an external parser's responses for agents that the current rules miss.

Every keyword in an agent yields a candidate rule. A candidate is accepted with a label if the responses for
all agents containing its keyword agree on that label, which excludes boilerplate shared across products. The
missed agents among them, which are the only ones the rule would affect, must also agree. Each missed agent
then votes for its best accepted rule, so that one product yields one rule. Rules are matched to agents by
joining on the keyword, never by evaluating every rule against every agent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    count,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from devicebook.analysis.hits import aggregate_agent_traffic
from devicebook.functions.aggregates import total
from devicebook.functions.text import distinct_matches
from devicebook.lookup.worklist import filter_usable_agents
from devicebook.operators.joins import Dimension
from devicebook.operators.numbering import with_position
from devicebook.parsing.rules import FLAG_KINDS, TEXT_KINDS, RuleSet
from devicebook.schema import AGENT, UNKNOWN
from devicebook.sources.scratch import materialize

# The parser response field that holds the label for each kind of rule.
_LABEL_FIELDS = {**{kind: name for kind, (name, _) in TEXT_KINDS.items()}, **FLAG_KINDS}
# Values treated as missing, and labels that mean an unrecognized name or a false flag.
_MISSING_VALUES = ("", "None", "nan", "n/a")
_NEGATIVE_LABELS = ("Other", UNKNOWN, "false")


@dataclass(frozen=True)
class _RuleTemplate:
    """Regex template for rules of the given `kinds`: `finder` captures a keyword to wrap in `before` and `after`."""

    kinds: tuple[str, ...]
    finder: str
    before: str
    after: str


_WORD_START = r"(?<![\p{L}\w-])"
_WORD = _WORD_START + r"(\p{L}[\p{L}\w-]*+)"
_TEMPLATES = {
    "product": _RuleTemplate(
        ("device", *FLAG_KINDS), f"{_WORD}/[0-9]", _WORD_START, "/[0-9]"
    ),
    "versioned": _RuleTemplate(
        ("browser", "os"),
        f"{_WORD}[/ ][0-9]",
        _WORD_START,
        "[/ ]([0-9]+(?:[._][0-9]+)*+)",
    ),
    "model": _RuleTemplate(
        ("device",),
        r"; (\p{L}++)(?=[ -][^;)]*+[;)])",
        "; (",
        "[ -][^;)]*?)(?: Build/|[;)])",
    ),
}


def propose_rules(
    records: DataFrame,
    rule_table: DataFrame,
    hits: DataFrame,
    min_agents: int = 2,
    min_precision: float = 0.9,
) -> DataFrame:
    """Return rows to append to the rule table, with supporting metrics for each rule.

    `supporting_agents` counts the rule's votes, and `precision` is the fraction of labeled missed agents it gets right.
    `agents_gained` and `hit_rows_gained` count the missed agents in `hits` that it matches, and their rows.
    """
    rules = RuleSet.load(rule_table)
    responses = _with_keywords(_merge_parser_responses(records), rules).withColumn(
        "agent_no", monotonically_increasing_id()
    )
    candidates = _candidates(
        materialize(responses.drop(AGENT), "replies"), _LABEL_FIELDS, "agent_no"
    )
    selected = _select_rules_by_vote(
        candidates, _filter_candidate_rules(candidates, min_precision)
    ).filter(col("supporting_agents") >= min_agents)
    proposals, _ = with_position(selected, [desc("supporting_agents"), "rule"])

    coverage_gains = (
        _candidates(
            _with_keywords(aggregate_agent_traffic(hits), rules), {}, "hit_rows"
        )
        .filter("missed")
        .groupBy("rule")
        .agg(
            count("*").alias("agents_gained"),
            F.sum("hit_rows").alias("hit_rows_gained"),
        )
    )
    priorities = create_map(
        *[
            lit(part)
            for kind in _LABEL_FIELDS
            for part in (kind, _get_new_rule_priority(rules, kind))
        ]
    )
    max_rule_id = rule_table.agg(coalesce(F.max("rule_id"), lit(0))).scalar()
    return proposals.join(coverage_gains, "rule", "left").select(
        (max_rule_id + col("position")).alias("rule_id"),
        "rule.kind",
        priorities[col("rule.kind")].alias("priority"),
        _build_rule_pattern().alias("pattern"),
        when(col("rule.kind").isin(*TEXT_KINDS), col("label")).alias("label"),
        "supporting_agents",
        "precision",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("agents_gained", "hit_rows_gained")
        ],
    )


def _merge_parser_responses(records: DataFrame) -> DataFrame:
    """Merge parser responses into one row per agent. A field is null unless all its non-missing values agree."""
    consensus_columns = []
    for field in _LABEL_FIELDS.values():
        trimmed = regexp_replace(
            col(field).cast("string"), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""
        )
        label = when(~trimmed.isin(*_MISSING_VALUES), trimmed)
        consensus_columns.append(
            when(F.min(label) == F.max(label), F.min(label)).alias(field)
        )
    responses = filter_usable_agents(records).dropna(
        how="all", subset=list(_LABEL_FIELDS.values())
    )
    return responses.groupBy(AGENT).agg(*consensus_columns)


def _with_keywords(agents: DataFrame, rules: RuleSet) -> DataFrame:
    """Add each template's keywords, and a flag per kind for whether the current rules miss the agent."""
    keywords = {
        f"{name}_keywords": distinct_matches(AGENT, template.finder, 1)
        for name, template in _TEMPLATES.items()
    }
    text_missed = {f"{kind}_missed": rules.name(kind) == UNKNOWN for kind in TEXT_KINDS}
    flag_missed = {f"{kind}_missed": ~rules.matches(kind) for kind in FLAG_KINDS}
    return agents.withColumns({**keywords, **text_missed, **flag_missed})


def _candidates(
    agents: DataFrame, label_fields: Mapping[str, str], passthrough_column: str
) -> DataFrame:
    """Explode `_with_keywords` output into one row per agent and candidate `rule`, with `answer` and `missed`."""
    struct_exprs = [
        f"struct('{kind}' AS kind, '{name}' AS template, {name}_keywords AS keywords, "
        f"{kind}_missed AS missed, {label_fields.get(kind, 'NULL')} AS answer)"
        for name, template in _TEMPLATES.items()
        for kind in template.kinds
    ]
    return (
        agents.selectExpr(
            passthrough_column, f"inline(array({', '.join(struct_exprs)}))"
        )
        .withColumn("keyword", explode("keywords"))
        .selectExpr(
            passthrough_column,
            "struct(kind, template, keyword) AS rule",
            "missed",
            "answer",
        )
    )


def _filter_candidate_rules(candidates: DataFrame, min_precision: float) -> Dimension:
    """Keep the candidate rules whose agents have a majority `label` that is positive and meets `min_precision`."""
    has_answer = isnotnull("answer")
    accepted_rules = (
        candidates.groupBy("rule", "answer")
        .agg(count("*").alias("agents"), count_if("missed").alias("missed"))
        .groupBy("rule")
        .agg(
            F.max(when(has_answer, struct("agents", "missed", "answer"))).alias(
                "usual"
            ),
            total("agents").alias("agents"),
            total("agents", has_answer).alias("all_answers"),
            total("missed", has_answer).alias("missed_answers"),
        )
        .withColumn("precision", try_divide("usual.missed", "missed_answers"))
        .filter(try_divide("usual.agents", "all_answers") >= min_precision)
        .filter(
            (col("precision") >= min_precision)
            & ~col("usual.answer").isin(*_NEGATIVE_LABELS)
        )
        .filter("2 * usual.agents > agents")
        .selectExpr(
            "rule", "usual.answer AS label", "usual.agents AS answers", "precision"
        )
    )
    return Dimension.stored(accepted_rules, "rule", "trusted_rules")


def _select_rules_by_vote(
    candidates: DataFrame, accepted_rules: Dimension
) -> DataFrame:
    """Count one vote per missed agent and kind for its best-supported rule. Ties favor a keyword found in the label."""
    sort_key = struct("answers", "precision", contains("label", "rule.keyword"), "rule")
    return (
        accepted_rules.join(candidates.filter("missed"), "inner")
        .filter("answer = label")
        .groupBy("agent_no", "rule.kind")
        .agg(max_by(struct("rule", "label", "precision"), sort_key).alias("vote"))
        .groupBy("vote.rule", "vote.label", "vote.precision")
        .agg(count("*").alias("supporting_agents"))
    )


def _build_rule_pattern() -> Column:
    """Build the regex for a `rule`. Keywords contain no characters that need escaping."""
    patterns = [
        when(
            col("rule.template") == name,
            concat(lit(template.before), "rule.keyword", lit(template.after)),
        )
        for name, template in _TEMPLATES.items()
    ]
    return coalesce(*patterns)


def _get_new_rule_priority(rules: RuleSet, kind: str) -> int:
    """Return a priority after the kind's rules, to preserve parsed names, but before trailing unlabeled catch-alls."""
    existing = rules.of_kind(kind)
    catch_alls = list(takewhile(lambda rule: rule.label is None, reversed(existing)))
    if kind in TEXT_KINDS and catch_alls:
        return catch_alls[-1].priority - 1
    return max((rule.priority for rule in existing), default=0) + 10
