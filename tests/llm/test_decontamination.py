"""Tests for the suffix automaton and decontamination against brute-force n-gram matching."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devicebook.llm.decontamination import decontaminate
from devicebook.llm.suffix_automaton import SuffixAutomaton
from devicebook.llm.window_screen import add_windows, might_contain_window
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_items_df,
    random_text,
)
from tests.support import to_multiset, get_query_plan, recorded_tasks


def reference_occurrences(words, items, window):
    """Return (end, length, item_id) for every benchmark item n-gram that occurs in `words`."""
    return {
        (end, length, item_id)
        for item_id, item_words in items
        if (length := min(window, len(item_words)))
        for start in range(len(item_words) - length + 1)
        for end in range(length, len(words) + 1)
        if words[end - length : end] == item_words[start : start + length]
    }


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", max_size=9), max_size=5),
    st.text("abc", max_size=25),
    st.integers(1, 5),
)
def test_automaton_finds_all_windows_and_longest_match(texts, stream, window):
    automaton = SuffixAutomaton(list(enumerate(texts)), window)
    actual = set()
    for end, match_length, windows in automaton.scan(stream):
        actual |= {
            (end, key[0], item_id)
            for key in windows
            for item_id in automaton.owners[key]
        }
        assert match_length == max(
            end - start
            for start in range(end)
            if any(stream[start:end] in text for text in texts)
        )
    assert actual == reference_occurrences(stream, list(enumerate(texts)), window)
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, texts))


@pytest.mark.parametrize("bytes_per_pass", [2**20, 100])
def test_single_and_multi_pass_match_brute_force(spark, bytes_per_pass):
    rng = random.Random(0)
    parts = ["a ", "A, ", "b\n", "é_", "É-", "7."]
    items = [
        (item_id, "".join(rng.choices(parts, k=rng.choice([0, 3, 3, 4, 9, 12]))))
        for item_id in range(5, 25)
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(200)]

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("A", "a"))

    expected = {}
    for doc_id, text in enumerate(texts):
        occurrences = reference_occurrences(
            tokenize(text),
            [(item_id, tokenize(item_text)) for item_id, item_text in items],
            4,
        )
        hit_positions = {
            position
            for end, length, _ in occurrences
            for position in range(end - length, end)
        }
        expected[doc_id] = (
            len(tokenize(text)),
            len(hit_positions),
            sorted({str(item_id) for *_, item_id in occurrences}),
        )

    items = make_items_df(spark, items)
    result_df = decontaminate(
        make_documents_df(spark, enumerate(texts)),
        items,
        4,
        bytes_per_pass=bytes_per_pass,
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected
    assert (
        decontaminate(result_df.selectExpr("doc_id", "clean_text AS text"), items, 4)
        .filter("n_hit > 0")
        .isEmpty()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("ab", max_size=7), max_size=4),
    st.lists(st.text("abc", max_size=12)),
    st.integers(1, 5),
)
def test_prefilter_has_no_false_negatives(items, texts, window):
    def to_space_separated_array(values):
        return pa.array(
            [" ".join(letters).encode() for letters in values], pa.large_binary()
        )

    bits = np.zeros(64, np.uint8)
    candidate_mask = might_contain_window(
        bits,
        add_windows(bits, to_space_separated_array(items), window),
        to_space_separated_array(texts),
    )
    for text, is_candidate in zip(texts, candidate_mask, strict=True):
        assert is_candidate or not reference_occurrences(
            text, list(enumerate(items)), window
        )


def test_multiple_automata_need_only_two_document_scans(spark):
    items = [(item_id, random_text(f"item {item_id}", 30)) for item_id in range(40)]
    texts = [random_text(doc_id, 40) for doc_id in range(5000)]
    texts[:40] = [f"{text} {item_text}" for text, (_, item_text) in zip(texts, items)]
    documents, items = make_documents_df(spark, enumerate(texts)), make_items_df(
        spark, items
    )
    with recorded_tasks(spark) as tasks:
        actual = collect_by_doc_id(
            decontaminate(documents, items, bytes_per_pass=1000).filter("n_hit > 0"),
            "n_hit",
            "item_ids",
        )
    assert actual == {doc_id: (30, [str(doc_id)]) for doc_id in range(40)}
    assert sum(task.scanned for task in tasks) < 2.5 * len(texts)


@pytest.mark.parametrize("screen_bytes", [1, 2**20])
def test_prefilter_size_does_not_affect_edge_case_results(spark, screen_bytes):
    question = random_text("question", 20)
    long_text = random_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (None, question),
        (3, question),
        (3, question),
        (3, "Two, words"),
        (4, long_text),
    ]
    items = make_items_df(
        spark,
        [
            (None, question),
            (1, "two words"),
            (2, "?!"),
            (3, long_text[-200:]),
            (4, question),
            (5, None),
        ],
    )
    documents = make_documents_df(spark, rows)
    prefiltered_df = decontaminate(
        documents, items, bytes_per_pass=200, screen_bytes=screen_bytes
    )
    assert to_multiset(prefiltered_df.selectExpr("to_json(struct(*))")) == to_multiset(
        decontaminate(documents, items).selectExpr("to_json(struct(*))")
    )


def test_removes_matched_passages_and_rejects_mostly_contaminated_documents(spark):
    question = random_text("question", 14).split()
    filler = random_text("filler", 20)
    quoted = ", ".join(question[1:13]).upper()
    too_short = " ".join(question[:9])
    texts = [
        f"Größe {filler}: “ {quoted} ” End.",
        too_short,
        " ".join(question) + " indeed",
    ]
    result_df = decontaminate(
        make_documents_df(spark, enumerate(texts)),
        make_items_df(spark, [(1, " ".join(question))]),
    )
    assert collect_by_doc_id(result_df, "clean_text", "longest_match", "kept") == {
        0: (f"Größe {filler}: “ … ” End.", 12, True),
        1: (too_short, 0, True),
        2: ("… indeed", 14, False),
    }
    plan = get_query_plan(result_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_benchmark_produces_no_matches(spark):
    result_df = decontaminate(
        make_documents_df(spark, [(1, "some words")]), make_items_df(spark, [])
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "kept") == {1: (2, 0, True)}
