"""Detect and mask personal data (PII) in documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from devicebook.llm.arrays import iter_text_slices
from devicebook.llm.columns import deterministic_sample, with_computed_columns
from devicebook.llm.personal_data.examples import generate_examples
from devicebook.llm.personal_data.patterns import (
    PATTERN_KINDS,
    Span,
    find_pattern_spans,
)
from devicebook.llm.personal_data.semi_crf import SemiMarkovCrf

_PASSAGE_CHARACTERS = 100
_SLICE_BYTES = 64 * 1024
_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)
_DETECTION_RESULT_TYPE = pa.struct(
    [("spans", pa.list_(_SPAN)), ("masked_text", pa.string())]
)


def train_span_model(
    documents: DataFrame, example_count: int = 6000, seed: int = 0
) -> SemiMarkovCrf:
    """Train a model on `example_count` examples that `generate_examples` builds from sampled corpus passages.

    To train on annotated texts, pass them to `SemiMarkovCrf` instead. An empty corpus falls back to random words.
    """
    text_hash = xxhash64(lit(seed), "text")
    start = (
        pmod(text_hash, greatest(length("text") - _PASSAGE_CHARACTERS, lit(1))).cast(
            "int"
        )
        + 1
    )
    passages = documents.where(col("text") != "").select(
        xxhash64(text_hash, "doc_id").alias("draw"),
        substring("text", start, _PASSAGE_CHARACTERS).alias("passage"),
    )
    sample = deterministic_sample(
        passages, col("draw"), example_count, documents.count()
    ).collect()
    unique_passages = list(dict.fromkeys(row.passage for row in sample))
    return SemiMarkovCrf(
        generate_examples(unique_passages, example_count, seed), seed=seed
    )


def find_personal_data(documents: DataFrame, model: SemiMarkovCrf) -> DataFrame:
    """Add PII `spans` and `masked_text` columns in a single scan with no shuffle.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `by_pattern` flag.
    All strict pattern matches for emails, IP addresses, cards and phone numbers are included, along with any
    model-predicted entities they don't fully cover. Spans are sorted by start, then by kind, with
    pattern kinds first. Null and empty texts have no spans and pass through to `masked_text` unchanged.
    """

    def detect_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = (
                text_slice.to_pylist()
                for text_slice in iter_text_slices(batch, _SLICE_BYTES)
            )
            yield pa.array(
                [
                    row
                    for texts in slices
                    for row in map(_detect_and_mask, texts, model.find(texts))
                ],
                _DETECTION_RESULT_TYPE,
            )

    def build_output_columns(detection: Column) -> dict[str, Column]:
        return {
            "spans": detection["spans"],
            "masked_text": coalesce(detection["masked_text"], col("text")),
        }

    return with_computed_columns(
        documents,
        arrow_udf(detect_batches, from_arrow_type(_DETECTION_RESULT_TYPE))("text"),
        build_output_columns,
    )


def _detect_and_mask(
    encoded: bytes, entities: list[Span]
) -> tuple[list[tuple[str, int, int, bool]], str | None]:
    text = encoded.decode(errors="replace")
    matches = find_pattern_spans(text)
    if not matches and not entities:
        return [], None
    covered = bytearray(len(text))
    for _, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
    spans = [(*span, True) for span in matches]
    spans += [
        (kind, start, end, False)
        for kind, start, end in entities
        if not all(covered[start:end])
    ]
    spans.sort(
        key=lambda span: (span[1], (*PATTERN_KINDS, span[0]).index(span[0]), span[2])
    )

    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return spans, "".join([*parts, text[cursor:]])
