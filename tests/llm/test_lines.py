"""Tests for cross-site boilerplate removal and quality rules, including removal of lines repeated within a host."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    xxhash64,
)

from devicebook.llm import jobs, jobs_sql
from devicebook.llm.boilerplate import remove_cross_site_lines, find_cross_site_lines
from devicebook.llm.quality import METRIC_COLUMNS, QualityThresholds, judge_quality
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    force_distributed_execution,
)
from tests.support import to_multiset, get_query_plan, run_duckdb_sql


def reference_text_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize(
    "name", ["cross_site_boilerplate", "quality_verdicts", "benchmark_overlap"]
)
def test_job_matches_reference_sql(spark, shop_dir, name):
    columns, rows = run_duckdb_sql(
        shop_dir, getattr(jobs_sql, name.upper()), tables=("documents", "benchmark")
    )
    result_df = getattr(jobs, name)(spark, shop_dir)
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(rows)


def test_boilerplate_requires_min_distinct_sites(spark):
    notices = ["Copyright 2021 Wren", "copyright  1999\tWREN\r", " Copyright 7 wren"]
    rows = [
        (doc_id, f"own {site}\n\n{notices[doc_id]}", site)
        for doc_id, site in enumerate(["a", "b", None])
    ]
    rows += [
        (doc_id, "twice over\none site only", "ab"[doc_id == 3])
        for doc_id in range(3, 60)
    ]
    rows.append((60, "Copyright 0 Wren", "a"))
    with force_distributed_execution(spark):
        cleaned = collect_by_doc_id(
            remove_cross_site_lines(make_documents_df(spark, rows), min_sites=3),
            "clean_text",
            "removed_lines",
        )
    assert [cleaned[doc_id] for doc_id in range(3)] == [
        ("own a\n", [2]),
        ("own b\n", [2]),
        ("own None\n", [2]),
    ]
    assert cleaned[3] == cleaned[59] == ("twice over\none site only", [])
    assert cleaned[60] == ("", [0])


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    line_sites_df = spark.range(1, 400).select(
        col("id").alias("line"), explode(sequence(lit(1), "id")).alias("site")
    )
    lines_df = line_sites_df.withColumn("site", xxhash64("line", "site"))
    estimates = (
        lines_df.groupBy("line")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", 7)))
        .collect()
    )
    assert any((estimate >= 200) != (line >= 200) for line, estimate in estimates)

    actual = find_cross_site_lines(
        lines_df.union(lines_df), min_sites=200, sketch_bits=7
    ).collect()
    assert sorted(row.line for row in actual) == list(range(200, 400))
    assert {row.is_exact for row in actual} == {True, False}
    assert all(row.sites == row.line for row in actual if row.is_exact)


def test_text_metrics_match_brute_force(spark):
    rng, parts = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "b ",
        "\n",
        "\r\n",
        "\x0b",
        " ",
        "#",
        "\U0001f600<",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    texts += ["a " * 200_000, random_text("long", 60_000) + " x y z" * 2 + " x y"]
    actual = collect_by_doc_id(
        judge_quality(make_documents_df(spark, enumerate(texts))), *METRIC_COLUMNS
    )
    assert actual == {
        doc_id: reference_text_metrics(text) for doc_id, text in enumerate(texts)
    }


def test_removes_host_boilerplate_and_rejects_documents_with_too_little_text_left(
    spark,
):
    boilerplate = random_text("stock", 50)
    duplicate_text = random_text("copied", 30)
    rows = [
        (doc_id, f"{random_text(doc_id, 40)}\n{boilerplate}", "shop")
        for doc_id in range(5)
    ]
    rows += [
        (5, f"{boilerplate.upper()}\n{random_text(5, 15)}", "shop"),
        (6, boilerplate, "elsewhere"),
    ]
    rows += [(doc_id, duplicate_text, "shop") for doc_id in range(7, 60)]
    with force_distributed_execution(spark):
        actual = collect_by_doc_id(
            judge_quality(make_documents_df(spark, rows)),
            "kept",
            "clean_text",
            "n_removed_words",
        )
    assert actual[0] == (True, random_text(0, 40), 50)
    assert actual[5] == (False, random_text(5, 15), 50)
    assert actual[6] == (True, boilerplate, 0)
    assert actual[7] == actual[59] == (True, duplicate_text, 0)


@pytest.mark.parametrize(
    ("most", "share", "removed"), [(6, 0.3, 0), (5, 0.3, 6), (6, 0.29, 6)]
)
def test_removes_line_exceeding_either_threshold(spark, most, share, removed):
    rows = [
        (doc_id, random_text(doc_id, 20) + "\nread more" * (doc_id < 6), None)
        for doc_id in range(20)
    ]
    thresholds = QualityThresholds(max_line_documents=most, max_line_share=share)
    assert (
        judge_quality(make_documents_df(spark, rows), limits=thresholds)
        .filter("n_removed_words = 2")
        .count()
        == removed
    )


def test_quality_filter_computes_metrics_once_without_python_udfs(spark):
    filtered_df = (
        judge_quality(make_documents_df(spark, [(1, "a")]))
        .filter("kept")
        .select("clean_text")
    )
    plan = get_query_plan(filtered_df, "formatted")
    assert plan.count("[#*$%&|<>]") == 1 and "Python" not in plan
