"""Tests for the compression-based toxicity classifier, evaluated on held-out labels."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from devicebook.llm import jobs
from devicebook.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_parquet_df,
    random_text,
)
from tests.support import to_multiset, read_input_rows

VOCABULARY = random_text("vocabulary", 2000).split()
# Synthetic placeholders for toxic words.
INSULTS = ["blorf", "snarg", "grubnik", "zib"]


def make_text(seed, is_toxic):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(20, 200))
    if is_toxic:
        words[rng.randrange(len(words))] = rng.choice(INSULTS).upper() + "!"
    return " ".join(words)


TEXTS = {doc_id: make_text(doc_id, doc_id % 6 == 0) for doc_id in range(900)}


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_parquet_df(
        spark,
        [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)],
        "doc_id bigint, toxic int",
    )
    return train_toxicity_model(
        make_documents_df(spark, TEXTS.items()),
        labels_df,
        sample_rows=300,
        sample_bytes=200_000,
    )


def test_detects_single_toxic_word_in_unseen_texts(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, list(TEXTS.items())[600:]), model),
        "score",
    )
    flagged_ids = {doc_id for doc_id, score in scores.items() if score >= 0.5}
    toxic_ids = set(range(600, 900, 6))
    assert toxic_ids <= flagged_ids and len(flagged_ids - toxic_ids) <= 0.01 * len(
        scores
    )


def test_flags_toxic_suffix_of_long_text_but_not_empty_text(spark, model):
    long_text = " ".join(VOCABULARY * 100)
    texts = [long_text, f"{long_text} {' and '.join(INSULTS * 5)}", "", None]
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model), "score"
    )
    assert scores[1] > 0.5 > scores[0] and 0 < scores[2] == scores[3] < 0.5


def test_non_toxic_dictionary_prevents_flagging_quoted_insults(spark):
    prefixes = (
        ["blorf"] * 2 + ["blorf quoted verbatim"] + ["quoted verbatim"] * 3 + [""] * 4
    )
    texts = {
        doc_id: f"{prefixes[doc_id % 10]} {make_text(doc_id, False)}"
        for doc_id in range(600)
    }
    labels_df = make_parquet_df(
        spark,
        [(doc_id, int(doc_id % 10 < 2)) for doc_id in range(500)],
        "doc_id bigint, toxic int",
    )
    documents_df = make_documents_df(spark, texts.items())
    scores = collect_by_doc_id(
        score_toxicity(
            documents_df.filter("doc_id >= 500"),
            train_toxicity_model(documents_df, labels_df),
        ),
        "score",
    )
    assert {doc_id % 10 for doc_id, score in scores.items() if score >= 0.5} == {0, 1}


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(subdir, held_out_label):
        (tmp_path / subdir).mkdir()
        labels = [
            int(doc_id % 6 == 0) if zlib.crc32(b"%d" % doc_id) % 5 else held_out_label
            for doc_id in TEXTS
        ]
        tables = {
            "documents": {"text": list(TEXTS.values())},
            "labels": {"toxic": labels},
        }
        for table, columns in tables.items():
            pq.write_table(
                pa.table({"doc_id": list(TEXTS), **columns}),
                tmp_path / subdir / f"{table}.parquet",
            )
        return to_multiset(jobs.toxicity_scores(spark, str(tmp_path / subdir)))

    assert compute_scores("zeros", 0) == compute_scores("ones", 1)


def test_held_out_predictions_meet_recall_and_false_positive_targets(
    spark, tables_root
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(f"{tables_root}/sf0.1", "labels")
    }
    rows = jobs.toxicity_scores(spark, f"{tables_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
