"""Helpers for splitting documents into hashed lines and removing lines by line number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from devicebook.llm.columns import SPACE, bind, document_key
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize


def normalize_line(line: Column) -> Column:
    """Lowercase and trim a line, replace every number with 0, and collapse whitespace to single spaces."""
    # The regex skips single spaces, since replacing each of them would dominate the cost.
    collapsed = regexp_replace(line, rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " ")
    return lower(trim(regexp_replace(collapsed, "[0-9]+", "0")))


def hash_lines(documents: DataFrame, site: Column | str) -> DataFrame:
    """Materialize one row per non-blank line, without the text.

    Each row has the document's `key`, hashes of its `site`, its full `content` and the normalized `line`, and the
    line's `line_no` and `n_words`.
    """
    lines = documents.select(
        document_key(site).alias("key"),
        xxhash64(site).alias("site"),
        xxhash64("text").alias("content"),
        split("text", "\n").alias("lines"),
    ).select(
        "key",
        "site",
        "content",
        posexplode(transform("lines", _summarize_line)).alias("line_no", "summary"),
    )
    return materialize(
        lines.filter(isnotnull("summary")).select("*", "summary.*").drop("summary"),
        "lines",
    )


def _summarize_line(line: Column) -> Column:
    def build_summary(normalized: Column) -> Column:
        n_spaces = octet_length(normalized) - octet_length(
            replace(normalized, lit(" "))
        )
        return when(
            normalized != "",
            struct(xxhash64(normalized).alias("line"), (n_spaces + 1).alias("n_words")),
        )

    return bind(normalize_line(line), build_summary)


def find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return each `key` that has a `line` in `boilerplate`, with the matching `line_nos` and their total `n_words`.

    Boilerplate lines are frequent and skew the join, so it is broadcast if the measured size allows, or else salted.
    """
    matched_lines = Dimension.stored(
        boilerplate.select("line"), "line", "unwanted"
    ).join(lines, "left_semi")
    per_document = matched_lines.groupBy("key").agg(
        collect_set(struct("line_no", "n_words")).alias("lines")
    )
    n_words = aggregate("lines.n_words", lit(0).cast("long"), lambda acc, x: acc + x)
    return per_document.select(
        "key", sort_array("lines.line_no").alias("line_nos"), n_words.alias("n_words")
    )


def removal_columns(removal: Column) -> dict[str, Column]:
    """Build a document's `clean_text` and `removed_lines` from its `find_lines_to_remove` row, which may be null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removal["line_nos"]
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return {
        "clean_text": when(removal.isNull(), col("text")).otherwise(
            bind(split("text", "\n"), join_remaining_lines)
        ),
        "removed_lines": coalesce(removal["line_nos"], array().cast("array<int>")),
    }
