"""Column expressions for user agent strings and other free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def sql_string_literal(value: str | None) -> str:
    """Render a SQL string literal, hex-encoding text that quoting or variable substitution could alter."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if "'" in value or "${" in value:
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"r'{value}'"


def has_text(value: Column | str) -> Column:
    """Check that a value is not null, empty or entirely Unicode whitespace."""
    value = as_column(value)
    # Fast path: nearly every value starts with a printable ASCII character, which short-circuits the regex.
    return value.isNotNull() & (
        value.between("!", "~") | value.rlike(r"\P{IsWhite_Space}")
    )


def distinct_matches(value: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the distinct regex matches in order of first appearance."""
    return array_distinct(regexp_extract_all(value, lit(pattern), lit(group)))


def ascii_lower(value: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def words(value: Column | str) -> Column:
    """Tokenize text into distinct, lowercased sequences of ASCII letters."""
    return distinct_matches(ascii_lower(value), "[a-z]+")


def shape(value: Column | str) -> Column:
    """Replace each sequence of digits with '#'."""
    return regexp_replace(value, "[0-9]+", "#")


def normalize_spelling(value: Column | str) -> Column:
    """Normalize a user agent's quoting, plus-encoding, whitespace and case, which proxies and loggers may alter."""
    unquoted = replace(value, lit('"'))
    return ascii_lower(trim(regexp_replace(unquoted, r"[+\p{IsWhite_Space}]+", " ")))


def product_tokens(value: Column | str) -> Column:
    """Extract the distinct `product/version` tokens outside parenthesised comments."""
    without_comments = regexp_replace(value, r"\([^)]*+\)", " ")
    return distinct_matches(
        without_comments, r"(?<![^ \t\r\n])[A-Za-z][A-Za-z0-9._-]*+/[^ \t\r\n]+"
    )
