"""Tests for URL rules and blocklist filtering. All hosts are fictional."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, create_map, lit

from devicebook.llm import jobs
from devicebook.llm.url_filter import (
    canonical_url,
    apply_url_rules,
    with_bloom_filter_match,
)
from tests.llm.corpus import make_parquet_df, force_distributed_execution
from tests.support import to_multiset, get_query_plan


def make_pages_df(spark, urls):
    return make_parquet_df(spark, enumerate(urls), "page_id bigint, url string")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "HTTP://Shop.Example.NET/en/A?x=/de/#y": (
            "shop.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:8080/": ("example.net:8080", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.example.com/de/": (
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://example.org?next=http://net/": ("example.org", "", None, "allow"),
        "https://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages_df(
        spark, ["http://example.org/listed", "http://org/fr/", None, "", "example.net/"]
    )
    rows = sorted(
        jobs.compute_url_verdicts(
            make_pages_df(spark, expected), blocklist_df
        ).collect()
    )
    assert [row[1:5] for row in rows] == list(expected.values())


def test_equivalent_urls_have_same_canonical_form(spark):
    expected = {
        "HTTPS://user:word@WWW.Example.COM.:443//a//B/?utm_source=x&b=2&&a=1#top": "example.com/a/B?a=1&b=2",
        "http://example.com/a/B?b=2&a=1&gclid=7": "example.com/a/B?a=1&b=2",
        "http://example.com:8080/?": "example.com:8080",
        "http://wwwexample.com/?gclids=1": "wwwexample.com?gclids=1",
        "file:///etc": None,
    }
    assert (
        dict(
            make_pages_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id < 20000 AS is_key", "concat('example.com/', id) AS canonical_url"
    )
    match_counts = to_multiset(
        with_bloom_filter_match(
            urls_df, urls_df.filter("is_key"), 20_000 * 16 // 512
        ).select("is_key", "is_possible")
    )
    assert match_counts[True, True] == 20_000 and 0 < match_counts[False, True] < 60


@pytest.mark.parametrize("is_large", [False, True])
def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, is_large
):
    urls = [f"http://example.com/{i}" for i in range(2000)]
    page_urls = [
        *urls,
        *[urls[0], urls[1], None] * 300,
        "http://example.com/" + "a/" * 200_000,
    ]
    with force_distributed_execution(spark) if is_large else nullcontext():
        result_df = apply_url_rules(
            make_pages_df(spark, page_urls),
            make_pages_df(spark, urls[::2] * 2),
            bits_per_url=1,
        )
        verdicts = to_multiset(result_df.select("url", "verdict"))
    assert verdicts == to_multiset(
        (url, "block" if url in urls[::2] else "allow") for url in page_urls
    )
    assert "ShuffledHashJoin" in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)


def test_preserves_extra_columns_and_handles_empty_tables(spark):
    extra_columns = ["page", "block", "is_possible", "word_0", "_hash", "a.b"]
    pages_df = make_pages_df(spark, ["http://example.com/"] * 30).withColumn(
        "Verdict", lit(1)
    )
    pages_df = pages_df.withColumns(
        {name: create_map(lit("mine"), lit(name)) for name in extra_columns}
    )
    with force_distributed_execution(spark):
        rows = apply_url_rules(pages_df, make_pages_df(spark, [])).collect()
    assert len(rows) == 30
    assert all(
        row.verdict == "allow" and row[name] == {"mine": name}
        for row in rows
        for name in extra_columns
    )
    assert apply_url_rules(make_pages_df(spark, []), pages_df).collect() == []
