"""Tests for the output of each corpus pipeline stage on typical and edge-case documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from devicebook.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_items_df,
    random_text,
    force_distributed_execution,
)
from tests.support import to_multiset, get_query_plan

QUESTION = random_text("question", 20)
CLEAN_ROWS = [
    (doc_id, random_text(doc_id, 60), "abc"[doc_id % 3]) for doc_id in range(90)
]
DIRTY_ROWS = [
    (100, "too short", "a"),
    (101, "again and " * 30, "a"),
    (102, CLEAN_ROWS[0][1], "b"),
    (103, CLEAN_ROWS[1][1] + " postscript", "c"),
    (104, f"{random_text(104, 60)} {QUESTION}", "a"),
    *[
        (doc_id, f"{random_text(doc_id, 60)}\nSign up today", "b")
        for doc_id in range(110, 116)
    ],
]
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (None, random_text("no id", 30), None),
    (4, random_text(4, 50_000), "a"),
]
EDGE_CASE_ROWS += [(3, random_text(3, 30), "a")] * 2


def make_pipeline_input_df(spark, rows):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return (
        make_documents_df(spark, rows)
        .withColumns(metadata_columns)
        .select(*corpus_pipeline.DOCUMENT_COLUMNS)
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    make_items_df(spark, [(1, QUESTION)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    make_pipeline_input_df(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, corpus_dir):
    documents = stage_df = make_pipeline_input_df(spark, CLEAN_ROWS + DIRTY_ROWS)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        stage_df = materialize(stage(spark, stage_df, corpus_dir), "stage")
        assert stage_df.dtypes[:5] == documents.dtypes
        results.append(stage_df.collect())
    filtered, deduplicated, decontaminated, mixed, sharded = results

    def get_doc_ids(rows):
        return {row[0] for row in rows}

    assert get_doc_ids(CLEAN_ROWS + DIRTY_ROWS) - get_doc_ids(filtered) == {100, 101}
    assert all(
        "Sign up" not in row.text and row.n_chars == len(row.text) for row in filtered
    )
    assert get_doc_ids(filtered) - get_doc_ids(deduplicated) == {102, 103}
    assert get_doc_ids(deduplicated) - get_doc_ids(decontaminated) == {104}
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"a": 60, "b": 28, "c": 56}, abs=2
    )
    assert (
        to_multiset(mixed).keys() <= to_multiset(decontaminated).keys()
        and max(to_multiset(mixed).values()) == 2
    )
    assert to_multiset(row[:5] for row in sharded) == to_multiset(mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(mixed)
    assert len({(row.doc_id, row.shard) for row in sharded}) == len(get_doc_ids(mixed))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_duplicates", [1, None, 3, 4]),
        ("decontamination", [1, 2, None, 3, 3, 4]),
        ("source_mix", None),
        ("sharding", [1, 2, None, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, corpus_dir, name, kept):
    extra_columns = dict.fromkeys(
        ["kept", "is_kept", "clean_text", "size", "shard", "key"], lit("mine")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        make_pipeline_input_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns),
        corpus_dir,
    )
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts == Counter(kept) if kept else id_counts.keys() == {None, 3, 4}
    assert result_df.columns[5:] == (
        ["size", "shard", "slot"] if name == "sharding" else []
    )


@pytest.mark.parametrize(
    "name", ["quality_rules", "near_duplicates", "source_mix", "sharding"]
)
def test_joining_stage_results_shuffles_text_column_once(spark, corpus_dir, name):
    with force_distributed_execution(spark):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, make_pipeline_input_df(spark, CLEAN_ROWS[:3]), corpus_dir
        )
        assert (
            len(
                re.findall(
                    r"\) Exchange\nInput .*text#",
                    get_query_plan(result_df, "formatted"),
                )
            )
            == 1
        )


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
