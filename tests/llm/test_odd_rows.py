"""Edge-case tests for every operator: nulls, empty and very long texts, duplicates, column name collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, expr, lit

from devicebook.llm.boilerplate import remove_cross_site_lines
from devicebook.llm.decontamination import decontaminate
from devicebook.llm.mixing import plan_mix, assign_cyclic_weights
from devicebook.llm.near_duplicates.classes import classify_near_duplicates
from devicebook.llm.personal_data.detection import find_personal_data, train_span_model
from devicebook.llm.quality import judge_quality
from devicebook.llm.sharding import shard_documents
from devicebook.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    make_documents_df,
    make_parquet_df,
    make_items_df,
    random_text,
    force_distributed_execution,
)
from tests.support import to_multiset

ORDINARY = random_text("ordinary", 40)
LONG = random_text("long", 150_000)
ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t\n", "a"),
    (4, ORDINARY, "a"),
    (4, ORDINARY, "a"),
    (4, random_text("same id", 40), "a"),
    (None, random_text("no id", 40), None),
    (5, LONG, "b"),
    (6, "x" * 1_000_000, "b"),
    (7, "\x00 \U0001f600 日本語 ß", ""),
]
# Names of the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "key size shard slot group copy score kept is_kept class_id n_words clean_text spans item_ids masked_text "
    "removed_lines line site block toxic origin found draw _hash _salt _slot _range"
).split()


def scored(documents):
    labels_df = make_parquet_df(
        documents.sparkSession,
        [(1, 0), (4, 1), (5, None), (None, 1), (99, 1)],
        "doc_id bigint, toxic int",
    )
    return score_toxicity(documents, train_toxicity_model(documents, labels_df))


OPERATORS = {
    "sharding": lambda documents: shard_documents(documents, 3),
    "toxicity": scored,
    "boilerplate": remove_cross_site_lines,
    "quality": judge_quality,
    "decontamination": lambda documents: decontaminate(
        documents,
        make_items_df(
            documents.sparkSession,
            [(1, LONG[-200:]), (2, None), (3, "?!"), (None, ORDINARY)],
        ),
    ),
    "personal_data": lambda documents: find_personal_data(
        documents, train_span_model(documents)
    ),
    "near_duplicates": classify_near_duplicates,
}
# For each operator, a SQL predicate that every output row must satisfy.
EXPECTED = {
    "sharding": "size = coalesce(octet_length(text), 0) + 1 AND shard BETWEEN 0 AND 2",
    "toxicity": "score BETWEEN 0 AND 1",
    "boilerplate": "clean_text <=> text AND size(removed_lines) = 0",
    "quality": "kept = coalesce(doc_id IN (4, 5), true) AND (n_words = 0) = coalesce(doc_id <= 3, false)",
    "decontamination": f"kept != equal_null(text, '{ORDINARY}') AND size(item_ids) = int(doc_id <=> 5)",
    "personal_data": "masked_text <=> text AND size(spans) = 0",
    "near_duplicates": "class_id <=> if(doc_id = 2, 1, doc_id)",
}


def with_clashing_columns(documents):
    extra_columns = {
        name: create_map(lit("mine"), lit(name)) for name in [*CLASHING_COLUMNS, "a.b"]
    }
    return documents.withColumns(extra_columns)


@pytest.fixture(scope="module")
def odd_documents(spark):
    return with_clashing_columns(make_documents_df(spark, ROWS))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_and_preserves_rows_and_columns(
    spark, odd_documents, name
):
    with force_distributed_execution(spark):
        result_df = OPERATORS[name](odd_documents)
        rows = result_df.withColumn("is_as_expected", expr(EXPECTED[name])).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(ROWS)
    assert all(row.is_as_expected for row in rows)
    assert max(Counter(result_df.columns).values()) == 1 and set(
        odd_documents.columns
    ) <= set(result_df.columns)
    passthrough_columns = [
        column for column, dtype in result_df.dtypes if dtype.startswith("map")
    ]
    assert len(passthrough_columns) >= len(CLASHING_COLUMNS) - 5
    assert all(
        row[column] == {"mine": column}
        for row in rows
        for column in passthrough_columns
    )
    if name == "sharding":
        assert len({(row.shard, row.slot) for row in rows}) == len(ROWS)
    if name == "near_duplicates":
        assert sorted(row.doc_id for row in rows if not row.is_kept) == [2, 4]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


def test_double_volume_mix_includes_each_non_blank_row_twice(spark, odd_documents):
    with force_distributed_execution(spark):
        mix = plan_mix(
            odd_documents,
            assign_cyclic_weights(odd_documents, [1]),
            volume=2,
            block_tokens=2,
        )
        usage = mix.usage().collect()
        rows = mix.whole_documents().collect()
    assert to_multiset((row.doc_id,) for row in usage) == to_multiset(
        row[:1] for row in ROWS
    )
    assert all(
        row.taken == 2 * row.size and row.target == 2 * row.source_size for row in usage
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(2 * ROWS[3:])
    assert all(row[name] == {"mine": name} for row in rows for name in CLASHING_COLUMNS)


@pytest.mark.parametrize("rows", [[], ROWS[:3]])
def test_mix_samples_nothing_from_empty_or_blank_input(spark, rows):
    documents = make_documents_df(spark, rows)
    mix = plan_mix(documents, assign_cyclic_weights(documents, [1]))
    assert to_multiset(mix.usage().select("size", "target", "taken")) == to_multiset(
        [(0, 0.0, 0)] * len(rows)
    )
    assert mix.whole_documents().isEmpty()
