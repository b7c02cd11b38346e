"""Quality filters based on per-document metrics and on boilerplate lines repeated across a host's documents.

Implemented entirely with built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from devicebook.llm.columns import (
    WORD,
    bind,
    document_key,
    text_or_empty,
    with_computed_columns,
    with_joined_columns,
)
from devicebook.llm.lines import hash_lines, find_lines_to_remove, removal_columns
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    Attributes:
        min_words: The minimum word count of a document, both before and after line removal.
        max_repeat_percent: The maximum percentage of a document's words covered by repeated five-word windows.
        max_line_documents: A line is removed if it occurs in more than this many of a host's documents.
        max_line_share: A line is also removed if it occurs in more than this fraction of a host's documents.
        free_line_documents: A line in at most this many documents is always kept, however small the host.
        min_left_share: The minimum fraction of a document's words that must remain after line removal.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 1000
    max_line_share: float = 0.01
    free_line_documents: int = 4
    min_left_share: float = 0.3


def judge_quality(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines, and flag the documents that pass as `kept`.

    Line comparison ignores case, numbers and whitespace. Documents with identical text count once towards a line's
    frequency, so that exact duplicates aren't all stripped as boilerplate before deduplication can keep one of them.
    Null hosts are treated as a single host. A null or empty text has all metrics 0, fails, and is passed through
    unchanged as `clean_text`.

    Adds these columns:
        n_words, word_chars: The number of words, split on ASCII whitespace, and their total length in code points.
        n_symbols: The number of characters from `#*$%&|<>`.
        n_dup_lines: The number of non-blank lines that duplicate an earlier line of the text.
        n_repeat_words: The number of words in five-word windows that occur more than once in the text.
        base_failed: Whether the text is too short or too repetitive before line removal.
        clean_text, removed_lines, n_removed_words: The text without its host's frequent lines, and what was removed.
        kept: Whether the document passes the base checks and retains enough words after line removal.
    """

    def build_metric_columns(metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        n_repeats = metrics["n_repeat_words"]
        failed = (n_words < limits.min_words) | (
            100 * n_repeats > limits.max_repeat_percent * n_words
        )
        return {
            **{name: metrics[name] for name in METRIC_COLUMNS},
            "base_failed": failed,
        }

    def build_filter_columns(removal: Column) -> dict[str, Column]:
        n_removed = coalesce(removal["n_words"], lit(0))
        n_remaining = col("n_words") - n_removed
        too_short = (n_remaining < limits.min_words) | (
            n_remaining < limits.min_left_share * col("n_words")
        )
        return {
            **removal_columns(removal),
            "n_removed_words": n_removed,
            "kept": ~(col("base_failed") | too_short),
        }

    lines = hash_lines(documents, host).withColumn("line", xxhash64("site", "line"))
    removals = find_lines_to_remove(lines, _find_frequent_lines(lines, limits))
    documents = with_computed_columns(
        documents, _compute_metrics(text_or_empty()), build_metric_columns
    )
    return with_joined_columns(
        documents, document_key(host), removals, build_filter_columns
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the lines whose per-host document frequency exceeds a threshold.

    Both distinct counts shuffle by content first, which avoids skew from a hot host or line.
    """
    line_counts = lines.groupBy("site", "line").agg(
        count_distinct("content").alias("documents")
    )
    repeated = materialize(
        line_counts.filter(col("documents") > limits.free_line_documents), "repeated"
    )
    host_counts = lines.groupBy("site").agg(
        count_distinct("content").alias("host_documents")
    )
    threshold = least(
        lit(limits.max_line_documents), limits.max_line_share * col("host_documents")
    )
    return (
        Dimension.stored(host_counts, "site", "hosts")
        .join(repeated, "inner")
        .filter(col("documents") > threshold)
    )


def _compute_metrics(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics_struct(words: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL)),
            bind(lines, _count_duplicates),
            when(
                size(words) > _WINDOW_WORDS,
                bind(_hash_windows(words), _count_repeated_words),
            ).otherwise(0),
        )
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            ]
        )

    return bind(regexp_extract_all(text, lit(WORD), 0), build_metrics_struct)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _hash_windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, _WINDOW_WORDS))
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent, avoiding quadratic cost."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(lit(_WINDOW_WORDS), get(starts, i + 1) - start),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    windows = transform(
        hashes, lambda value, start: struct(value.alias("hash"), start.alias("start"))
    )
    return when(_count_duplicates(hashes) == 0, 0).otherwise(
        bind(bind(sort_array(windows), find_repeated_starts), count_covered_words)
    )
