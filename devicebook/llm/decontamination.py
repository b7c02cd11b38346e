"""Detect and remove passages of training documents that overlap with benchmark items."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_type

from devicebook.llm.arrays import NORMALIZATION_TABLE, iter_text_slices
from devicebook.llm.columns import (
    document_key,
    integer_divide,
    with_computed_columns,
    with_joined_columns,
)
from devicebook.llm.suffix_automaton import SuffixAutomaton
from devicebook.llm.totals import with_prefix_sums
from devicebook.llm.window_screen import add_windows, might_contain_window
from devicebook.sources.scratch import materialize, materialize_measured, unique_name

# Replaces a removed passage. It counts as a word, so the words on either side can't form a new match.
OMISSION_MARKER = "…"

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(_SPAN)),
        ("item_ids", pa.list_(pa.string())),
        ("clean_text", pa.string()),
    ]
)


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    window_size: int = 10,
    max_coverage: float = 0.5,
    bytes_per_pass: int = 2**20,
    screen_bytes: int = 2**26,
) -> DataFrame:
    """Scan every document with a suffix automaton of the benchmark items, and remove the matching passages.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A match is removed if it has at
    least `window_size` words or covers a whole item. Items without words match nothing, and null item ids are omitted
    from `item_ids`. A null or empty text has no words, is kept, and is returned unchanged as `clean_text`.

    Args:
        documents: DataFrame with `doc_id` and `text`.
        items: DataFrame with `item_id` and `text`.
        window_size: Minimum match length in words, unless the match covers a whole item.
        max_coverage: Maximum fraction of a document's words that can be removed for it to be kept.
        bytes_per_pass: Bytes of item text per automaton, which uses about 200 times that much memory in each Python
            worker. Items that fit in one batch need one scan and no shuffle. Any number of extra batches adds one
            scan, which prefilters the documents so that their automata read only candidates. The result is the same.
        screen_bytes: Maximum size of the prefilter. The smaller it is relative to the items, the more false
            positives are rescanned.

    Adds these columns:
        n_words, n_hit: The total word count, and the number of words removed.
        spans: The removed passages, as zero-based ranges from `first_word` (inclusive) to `end_word` (exclusive).
        longest_match: The most consecutive words that a removed passage shares with a single item, or 0.
        item_ids: The ids of the matched items, as sorted strings.
        clean_text: The text with each removed passage replaced by an ellipsis.
        kept: Whether the removed fraction is at most `max_coverage`.
    """
    *initial_batches, last_batch = _split_items(items, bytes_per_pass)
    no_prior_results = lit(None).cast("array<int>")
    prior_column = unique_name("earlier")

    def find_matches(candidates: DataFrame, item_batch: DataFrame) -> DataFrame:
        df = candidates.select(
            "key",
            explode(
                array(_build_scanner(item_batch, window_size)("text", no_prior_results))
            ).alias("found"),
        )
        df = df.where("found.n_hit > 0").withColumn(
            "found", col("found").dropFields("clean_text")
        )
        return materialize(df, "found")

    def build_outputs(scan_result: Column) -> dict[str, Column]:
        return {
            **{field.name: scan_result[field.name] for field in _SCAN_RESULT_TYPE},
            "clean_text": coalesce(scan_result["clean_text"], col("text")),
            "kept": scan_result["n_hit"] <= max_coverage * scan_result["n_words"],
        }

    if initial_batches:
        is_candidate = _build_prefilter(
            initial_batches,
            window_size,
            min(screen_bytes, len(initial_batches) * bytes_per_pass),
        )
        candidates = documents.where(is_candidate("text")).select(
            document_key().alias("key"), "text"
        )
        candidates = materialize(candidates, "suspects")
        matches = reduce(
            DataFrame.unionByName,
            (find_matches(candidates, item_batch) for item_batch in initial_batches),
        )
        matches = matches.groupBy("key").agg(collect_set("found").alias("all"))
        documents = with_joined_columns(
            documents, document_key(), matches, lambda row: {prior_column: row["all"]}
        )
    else:
        documents = documents.withColumn(prior_column, no_prior_results)
    return with_computed_columns(
        documents,
        _build_scanner(last_batch, window_size)("text", prior_column),
        build_outputs,
    ).drop(prior_column)


def _split_items(items: DataFrame, batch_bytes: int) -> list[DataFrame]:
    """Split the items into one or more batches, each exceeding `batch_bytes` by at most one item."""
    items = (
        items.select(col("item_id").cast("string"), "text")
        .where(col("text") != "")
        .distinct()
    )
    items, total_bytes = materialize_measured(
        items, "items", coalesce(F.sum(octet_length("text")), lit(0))
    )
    if total_bytes <= batch_bytes:
        return [items]
    items = with_prefix_sums(items, ["item_id", "text"], before=octet_length("text"))
    items = materialize(
        items.withColumn("share", integer_divide(col("before"), batch_bytes)), "shares"
    )
    batch_ids = sorted(row.share for row in items.select("share").distinct().collect())
    return [
        items.where(col("share") == batch_id).select("item_id", "text")
        for batch_id in batch_ids
    ]


def _build_prefilter(
    item_batches: list[DataFrame], window_size: int, filter_bytes: int
) -> Callable[..., Column]:
    """Build a UDF that checks whether a text might match any of the items, using a filter of `filter_bytes` bytes."""
    bits, window_lengths = np.zeros(max(1, filter_bytes), np.uint8), set()
    for item_batch in item_batches:
        for item_texts in iter_text_slices(item_batch.toArrow()["text"]):
            window_lengths |= add_windows(bits, item_texts, window_size)
    broadcast_bits = item_batches[0].sparkSession.sparkContext.broadcast(bits)

    def prefilter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            masks = [
                might_contain_window(broadcast_bits.value, window_lengths, text_slice)
                for text_slice in iter_text_slices(texts)
            ]
            yield pa.array(np.concatenate([np.empty(0, bool), *masks]))

    return arrow_udf(prefilter, "boolean")


def _build_scanner(items: DataFrame, window_size: int) -> Callable[..., Column]:
    """Build a UDF that scans a text for the items and merges the matches with the results of prior passes."""
    broadcast_state = items.sparkSession.sparkContext.broadcast(
        {"items": [tuple(row) for row in items.collect()]}
    )

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # A Python worker caches broadcast values across tasks, so each worker builds the automaton only once.
        state = broadcast_state.value
        if "automaton" not in state:
            state["automaton"] = SuffixAutomaton(
                [(item_id, _words(text.encode())) for item_id, text in state["items"]],
                window_size,
            )
        for texts, prior_results in batches:
            text_iter = (
                text
                for text_slice in iter_text_slices(texts)
                for text in text_slice.to_pylist()
            )
            rows = zip(text_iter, prior_results.to_pylist())
            yield pa.array(
                [
                    _scan_text(state["automaton"], text, prior or [])
                    for text, prior in rows
                ],
                _SCAN_RESULT_TYPE,
            )

    return arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _scan_text(
    automaton: SuffixAutomaton, text: bytes, prior_results: list[dict]
) -> tuple:
    words = _words(text)
    spans = [
        (span["first_word"], span["end_word"])
        for result in prior_results
        for span in result["spans"]
    ]
    longest_match = max(
        (result["longest_match"] for result in prior_results), default=0
    )
    matched_windows = set()
    for end, match_length, windows in automaton.scan(words):
        spans.append((end - windows[-1][0], end))
        longest_match = max(
            longest_match,
            match_length if match_length >= automaton.window else windows[-1][0],
        )
        matched_windows.update(windows)
    if not spans:
        return len(words), 0, 0, [], [], None
    item_ids = set().union(
        *(result["item_ids"] for result in prior_results),
        *(automaton.owners[window] for window in matched_windows),
    )
    spans = _merge_spans(spans)
    n_hit = sum(end - start for start, end in spans)
    return (
        len(words),
        n_hit,
        longest_match,
        spans,
        sorted(item_ids - {None}),
        _remove_spans(text.decode(errors="replace"), spans),
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    boundaries = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (word_offsets[start][0], word_offsets[end - 1][1])
        ),
        len(text),
    ]
    return OMISSION_MARKER.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
