"""SQL fragments for matching regular expressions against `user_agent`.

Parsers assemble their rules as SQL text, because building the same expression from Column objects
takes several calls into the JVM per rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from devicebook.functions.text import sql_string_literal
from devicebook.schema import AGENT

# Matches one regex token and its quantifier. Flags, quoting and nested classes are deliberately unsupported.
_ELEMENT = re.compile(
    r"""
    (?: (?P<literal> \\[^A-Za-z0-9] | [^\\\[\](){}|*+?.^$] )
      | (?P<group> \(\?: | \((?!\?) )
      | (?P<look_around> \(\?<?[=!] )
      | (?P<ending> [|)] )
      | [.^$] | \\[AbBdDnrsStwWz] | \\[pP]\{\w+\} | \[ (?: \\[^Qc] | [^\\\[\]] )+ \]
    )
    (?P<repeat> (?: [*+?] | \{[0-9,]+\} )* )
    """,
    re.VERBOSE,
)


def count_capture_groups(
    spark: SparkSession, patterns: Iterable[str]
) -> dict[str, int]:
    """Count each pattern's capture groups using the Java regex engine that will run it. Omit invalid patterns."""
    compile_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile
    counts = {}
    for pattern in set(patterns):
        try:
            counts[pattern] = compile_pattern(pattern).matcher("").groupCount()
        except IllegalArgumentException:
            continue
    return counts


def keywords(pattern: str) -> list[str]:
    """Return literals such that every match of a valid pattern contains at least one, or [] if undetermined."""
    tokens = list(_ELEMENT.finditer(f"{pattern})"))
    if sum(len(token[0]) for token in tokens) <= len(pattern):
        return []
    literals = _extract_group_keywords(iter(tokens))
    return literals if all(literals) else []


def _extract_group_keywords(tokens: Iterator[re.Match[str]]) -> list[str]:
    """Consume tokens to the end of the current group, selecting the longest keywords for each alternative."""
    selected: list[str] = []
    candidates, current_literal = [], ""
    for token in tokens:
        if token["literal"] and not token["repeat"]:
            current_literal += token["literal"][-1]
            continue
        candidates = [*candidates, [current_literal]]
        current_literal = ""
        if token["group"]:
            candidates.append(_extract_group_keywords(tokens))
        elif token["look_around"]:
            _extract_group_keywords(tokens)
        elif token["ending"]:
            selected += max(candidates, key=lambda literals: min(map(len, literals)))
            candidates = []
            if token["ending"] == ")":
                return [""] if token["repeat"] else selected
    return [""]


def regex_match_sql(pattern: str) -> str:
    """Build a SQL predicate that tests whether the pattern matches the user agent.

    Java tries a pattern at every position unless it starts with a literal, which is many times slower
    than prefiltering on a keyword.
    """
    predicate = f"{AGENT} RLIKE {sql_string_literal(pattern)}"
    literals = keywords(pattern)
    if all(pattern.removeprefix("^").startswith(literal) for literal in literals):
        return predicate
    prefilter = " OR ".join(
        f"contains({AGENT}, {sql_string_literal(literal)})" for literal in literals
    )
    return f"({prefilter}) AND {predicate}"


def regex_extract_sql(pattern: str, group: int) -> str:
    """Build SQL that extracts a capture group from the first match, or an empty string if nothing is captured."""
    return f"regexp_extract({AGENT}, {sql_string_literal(pattern)}, {group})"


def first_match_sql(branches: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a short-circuiting CASE expression that returns the result of the first matching (pattern, result) pair.

    The `transform` wrapper keeps the branches out of whole-stage codegen, which would put them all in one method.
    That method quickly becomes too large for the JVM to optimise, and eventually too large to compile.
    """
    cases = " ".join(
        f"WHEN {regex_match_sql(pattern)} THEN {result}" for pattern, result in branches
    )
    return (
        f"transform(array(CASE {cases} ELSE {otherwise} END), found -> found)[0]"
        if cases
        else otherwise
    )
