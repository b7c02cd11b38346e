"""Tests for the strict PII patterns and the semi-Markov CRF. All names, numbers, addresses and secrets are synthetic."""

import hashlib
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devicebook.llm import jobs
from devicebook.llm.personal_data import semi_crf
from devicebook.llm.personal_data.detection import find_personal_data
from devicebook.llm.personal_data.examples import generate_examples
from devicebook.llm.personal_data.patterns import find_pattern_spans
from devicebook.llm.personal_data.semi_crf import SemiMarkovCrf, compute_span_marginals
from devicebook.llm.personal_data.tokens import Tokens
from tests.llm.corpus import collect_by_doc_id, make_documents_df, random_text
from tests.support import read_input_rows


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        indexed_digits = enumerate(reversed(extract_digits(match)))
        luhn_values = [
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in indexed_digits
        ]
        return 12 <= len(luhn_values) <= 19 and sum(luhn_values) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (label, *match.span())
        for label, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(scores, start, end):
    """Yield (score, entities) for every labeled segmentation of the tokens in [start, end)."""
    if start == end:
        yield 0.0, []
        return
    yield from enumerate_segmentations(scores, start + 1, end)
    for length_index, label in zip(*np.nonzero(np.isfinite(scores[start]))):
        for score, rest in enumerate_segmentations(
            scores, start + length_index + 1, end
        ):
            yield score + float(scores[start, length_index, label]), [
                (start, length_index, label),
                *rest,
            ]


@pytest.fixture(scope="module")
def model():
    return SemiMarkovCrf(generate_examples([], 6000))


_PARTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0",
    "256",
    "4111",
    "1111",
    "1.2.",
    "b.c",
    "٣",
]


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(_PARTS), max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("part", ["a", "7", "1 ", "a@", "@a.b", "+1"])
def test_pattern_search_handles_large_repetitive_input(part):
    assert find_pattern_spans(part * (1_000_000 // len(part)) + "; 192.0.2.1")[-1] == (
        "ip",
        1_000_002,
        1_000_011,
    )


def test_model_meets_precision_and_recall_on_held_out_examples(model):
    examples = generate_examples([], 1500, seed=1)
    predictions = model.find([text.encode() for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(predicted_spans))
        for (_, spans), predicted_spans in zip(examples, predictions)
    )
    assert true_positives >= 0.99 * sum(map(len, predictions))
    assert true_positives >= 0.92 * sum(len(spans) for _, spans in examples)


def test_decoding_and_marginals_match_brute_force(model):
    texts = [
        b"Dr. Ada Quill",
        b"",
        b"4111111111111111 4000000000000002",
        b"key=9f8e7d6c5b4a39281706 x",
        b"plain",
    ]
    tokens = Tokens(texts)
    scores = model.all_scores(tokens)
    expected = np.zeros((len(tokens), 16, len(model.kinds)))
    for predicted_spans, start, end in zip(
        model.find(texts, entity_cost=0), tokens.boundaries, tokens.boundaries[1:]
    ):
        segmentations = list(enumerate_segmentations(scores, start + 1, end))
        normalizer, offset = (
            sum(math.exp(score) for score, _ in segmentations),
            tokens.ends[start],
        )
        for score, entities in segmentations:
            for entity in entities:
                expected[entity] += math.exp(score) / normalizer
        assert predicted_spans == [
            (
                model.kinds[label],
                tokens.starts[span_start] - offset,
                tokens.ends[span_start + length_index] - offset,
            )
            for span_start, length_index, label in max(segmentations)[1]
        ]
    assert np.allclose(
        compute_span_marginals(scores, tokens.boundaries), expected, atol=1e-6
    )


def test_detects_entities_across_chunk_boundaries(model, monkeypatch):
    texts = [text.encode() for text, _ in generate_examples([], 200, seed=2)]
    expected = model.find(texts)
    monkeypatch.setattr(semi_crf, "_TOKENS_AT_ONCE", 7)
    assert model.find(texts) == expected


def test_model_supplements_patterns_without_false_positives(spark, model):
    filler = random_text("filler", 30_000)
    expected = {
        "Grüße \U0001f600 from ada.7@mail.example.com today": "Grüße \U0001f600 from [EMAIL] today",
        "Grüße \U0001f600 and write to ada [at] example [dot] org soon": "Grüße \U0001f600 and write to [EMAIL] soon",
        "please ask Mrs. Ada Quill or call (202) 555-0143 now": "please ask Mrs. [NAME] or call [PHONE] now",
        "both +1 (202) 555-0143 4111111111111111 together": "both [PHONE] [CARD] together",
        f"{filler} password=9f8e7d6c5b4a392817 done": f"{filler} password=[SECRET] done",
    }
    non_pii_texts = [
        "under the Open Table License version 2.0 since 1999-2004",
        "Buy " * 40,
        "incomprehensible. " * 20,
    ]
    expected |= {text: text for text in non_pii_texts}
    actual = collect_by_doc_id(
        find_personal_data(make_documents_df(spark, enumerate(expected)), model),
        "masked_text",
        "spans",
    )
    assert [actual[doc_id][0] for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert [actual[0][1], actual[1][1]] == [
        [("email", 13, 35, True)],
        [("email", 21, 47, False)],
    ]


def test_personal_data_job_reports_all_matches_and_none_in_plain_prose(spark, shop_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(shop_dir, "documents")
    }
    rows = jobs.personal_data_spans(spark, shop_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == label for span in spans)
            for label in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9@]", texts[row.doc_id])
