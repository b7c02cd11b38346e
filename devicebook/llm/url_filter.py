"""URL filtering with host and path rules and a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter: a URL's eight bits all fall in one 512-bit block, one in each
64-bit word. The filter is therefore a table, built with an aggregation and probed with a single join. Only candidate
matches are checked against the blocklist itself, in an exact hash join. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from devicebook.llm.columns import with_computed_columns
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize_counted

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = "^(?:utm_[a-z_]+|gclid|fbclid|msclkid)(?:=|$)"
_BLOCK_WORDS = 8
_OUTPUT_COLUMNS = ("host", "path", "canonical_url", "is_listed", "rule", "verdict")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and all its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `is_listed`, the name of the applied `rule` and the `verdict`.

    The matching rule with the longest name applies, with ties broken by input order. If none matches, `rule` is null
    and the verdict is `block` for a blocklisted URL and `allow` otherwise. A URL that is null or lacks `://` has an
    empty host and path and no canonical form, so it is allowed. Such URLs are ignored in the blocklist, as are
    duplicates.

    Args:
        pages: Rows with a `url`.
        blocklist: Rows with a `url` to block, matched on its `canonical_url`.
        rules: Allow and block rules, which take precedence over the blocklist.
        bits_per_url: The Bloom filter size. Affects how many URLs reach the exact join, but never a verdict.
    """
    keys = (
        blocklist.select(canonical_url(col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    keys, key_count = materialize_counted(keys, "listed")
    passthrough_columns = [
        name for name in pages.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    df = pages.drop(*_OUTPUT_COLUMNS).select(struct("*").alias("page"), "url")
    df = with_computed_columns(
        df, canonical_url(col("url")), lambda value: {"canonical_url": value}
    )

    probed_df = with_bloom_filter_match(
        df, keys, max(1, math.ceil(key_count * bits_per_url / (64 * _BLOCK_WORDS)))
    )
    blocklist_dim = Dimension(
        keys.withColumn("is_listed", lit(True)),
        "canonical_url",
        is_stored=True,
        is_hashed=True,
    )
    verified_df = blocklist_dim.join_scanned(probed_df.filter("is_possible"))
    df = verified_df.unionByName(
        probed_df.filter("NOT is_possible"), allowMissingColumns=True
    ).fillna(False, ["is_listed"])

    df = df.withColumns(
        {"host": extract_host(col("url")), "path": _extract_url_part(col("url"), 2)}
    )
    matched_rule = _select_matching_rule(rules, col("host"), col("path"))
    blocklist_verdict = when(col("is_listed"), "block").otherwise("allow")
    df = df.withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], blocklist_verdict),
        }
    )
    return df.select(
        *[col("page")[name].alias(name) for name in passthrough_columns],
        *_OUTPUT_COLUMNS,
    )


def extract_host(url: Column) -> Column:
    """Extract the text between the first `://` and the path, query or fragment, lowercasing ASCII letters."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, `www.`, default ports, repeated and trailing slashes, tracking parameters and the
    fragment, and sorts the remaining parameters.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(_extract_url_part(url, 2), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), r"(?s)^(?=.)", "?")
    return when(_extract_url_part(url, 1) != "", concat(host, path, query))


def with_bloom_filter_match(
    df: DataFrame, keys: DataFrame, block_count: int
) -> DataFrame:
    """Add `is_possible`, which is false only if a row's `canonical_url` is definitely not in `keys`.

    The filter is broadcast if its measured size is small enough. Otherwise rows are shuffled by block, and skewed
    blocks are split.
    """
    block_id = pmod(xxhash64(lit("block"), "canonical_url"), lit(block_count))
    url_hash = xxhash64("canonical_url")
    masks = {
        f"word_{word}": call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(url_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(_BLOCK_WORDS)
    }
    blocks = keys.groupBy(block_id.alias("block")).agg(
        *[bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    probed_df = Dimension.stored(blocks, "block", "bloom").join_scanned(
        df.withColumn("block", block_id)
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    )
    is_candidate = isnotnull("canonical_url") & coalesce(all_bits_set, lit(False))
    return probed_df.select(*df.columns, is_candidate.alias("is_possible"))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def _select_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    match_exprs = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
