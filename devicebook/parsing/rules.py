"""User agent parser driven by a table of ordered rules.

Rules are configuration, so they are compiled into the query as constant patterns. Parsing is then a
plain projection: no join with the rules, no shuffle and no Python on the executors.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from devicebook.functions.attributes import clean_attribute, device_category
from devicebook.functions.text import sql_string_literal
from devicebook.parsing.patterns import (
    first_match_sql,
    regex_match_sql,
    count_capture_groups,
    regex_extract_sql,
)
from devicebook.schema import UNKNOWN

log = logging.getLogger(__name__)

# Rule kinds that produce text, mapped to the fields set from the first matching rule's label and capture group.
TEXT_KINDS = {
    "browser": ("browser_family", "browser_version"),
    "os": ("os_family", "os_version"),
    "device": ("brand", "model"),
}
# Rule kinds that produce a boolean flag, which is true if any rule of that kind matches.
FLAG_KINDS = {
    "mobile": "is_mobile",
    "tablet": "is_tablet",
    "pc": "is_pc",
    "touch": "is_touch_capable",
    "bot": "is_bot",
}


@dataclass(frozen=True)
class Rule:
    """A rule table row, plus its cleaned label (`name`) and whether its pattern has a capture group (`captures`)."""

    rule_id: int
    kind: str
    priority: int
    pattern: str
    label: str | None
    name: str
    captures: bool


class RuleSet:
    """Valid rules ordered by (priority, rule_id). All expressions read the `user_agent` column."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: (rule.priority, rule.rule_id))

    @classmethod
    def load(cls, rules_df: DataFrame) -> RuleSet:
        """Load a rule table. Rules with invalid patterns are logged and skipped."""
        rows = rules_df.select(
            "rule_id", "kind", "priority", "pattern", "label", clean_attribute("label")
        ).collect()
        group_counts = count_capture_groups(
            rules_df.sparkSession, (row.pattern for row in rows)
        )
        if invalid_ids := [
            row.rule_id for row in rows if row.pattern not in group_counts
        ]:
            log.warning("Rules with an invalid pattern are skipped: %s", invalid_ids)
        return cls(
            Rule(*row, captures=group_counts[row.pattern] > 0)
            for row in rows
            if row.pattern in group_counts
        )

    @property
    def kinds(self) -> list[str]:
        return sorted({rule.kind for rule in self.rules})

    def of_kind(self, kind: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.kind == kind]

    def matches(self, kind: str) -> Column:
        """Return whether any rule of the given kind matches."""
        return expr(
            first_match_sql(
                ((rule.pattern, "true") for rule in self.of_kind(kind)), "false"
            )
        )

    def matching_ids(self, kind: str) -> Column:
        """Return the IDs of all matching rules of the given kind, in priority order."""
        ids = ", ".join(
            f"if({regex_match_sql(rule.pattern)}, {rule.rule_id}L, NULL)"
            for rule in self.of_kind(kind)
        )
        return expr(f"array_compact(CAST(array({ids}) AS ARRAY<BIGINT>))")

    def name(self, kind: str) -> Column:
        """Return the first matching rule's cleaned label, or 'Unknown' if no rule matches."""
        branches = (
            (rule.pattern, sql_string_literal(rule.name)) for rule in self.of_kind(kind)
        )
        return expr(first_match_sql(branches, sql_string_literal(UNKNOWN)))

    def category(self) -> Column:
        """Derive the device category from the mobile, tablet, PC and bot flags."""
        return device_category(*map(self.matches, ("mobile", "tablet", "pc", "bot")))

    def explain(self, agents_df: DataFrame) -> DataFrame:
        """Like `parse`, but also add the applied rules' IDs as `browser_rule_id`, `os_rule_id` and `device_rule_id`."""
        first_matches = {f"_{kind}": self._winner(kind) for kind in TEXT_KINDS}
        flags = {field: self.matches(kind) for kind, field in FLAG_KINDS.items()}
        select_exprs = []
        for kind, (label_col, capture_col) in TEXT_KINDS.items():
            capture = f"nullif(_{kind}.capture, '')"
            value = capture if kind == "device" else f"replace({capture}, '_', '.')"
            select_exprs += [
                f"_{kind}.id AS {kind}_rule_id",
                f"_{kind}.label AS {label_col}",
                f"{value} AS {capture_col}",
            ]
        return (
            agents_df.withColumns({**first_matches, **flags})
            .selectExpr("*", *select_exprs)
            .drop(*first_matches)
        )

    def parse(self, agents_df: DataFrame) -> DataFrame:
        """Add the first matching rules' labels and captures (null if absent) and the five flags."""
        return self.explain(agents_df).drop(*[f"{kind}_rule_id" for kind in TEXT_KINDS])

    def _winner(self, kind: str) -> Column:
        def build_struct_sql(rule: Rule) -> str:
            capture = regex_extract_sql(rule.pattern, 1) if rule.captures else "''"
            return f"named_struct('id', {rule.rule_id}L, 'label', {sql_string_literal(rule.label)}, 'capture', {capture})"

        null_struct = "CAST(NULL AS STRUCT<id: BIGINT, label: STRING, capture: STRING>)"
        return expr(
            first_match_sql(
                ((rule.pattern, build_struct_sql(rule)) for rule in self.of_kind(kind)),
                null_struct,
            )
        )
