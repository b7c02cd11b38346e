"""Jobs that run the corpus operators with production settings, as functions of `(spark, data_dir)`.

Each job reads a full table and returns results for every row.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from devicebook.llm.arrays import flatten_list_array
from devicebook.llm.boilerplate import remove_cross_site_lines
from devicebook.llm.columns import text_or_empty
from devicebook.llm.decontamination import decontaminate
from devicebook.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from devicebook.llm.near_duplicates.classes import classify_near_duplicates
from devicebook.llm.personal_data.detection import find_personal_data, train_span_model
from devicebook.llm.personal_data.patterns import PATTERN_KINDS
from devicebook.llm.quality import METRIC_COLUMNS, judge_quality
from devicebook.llm.sharding import shard_documents
from devicebook.llm.tables import read_corpus_table
from devicebook.llm.token_files import read_tokens, write_tokens
from devicebook.llm.toxicity import score_toxicity, train_toxicity_model
from devicebook.llm.url_filter import UrlRule, apply_url_rules
from devicebook.sources.scratch import new_scratch_path

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return shard_documents(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out the labels for 20% of the ids for evaluation."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(
        documents, train_toxicity_model(documents, labels.filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def cross_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    cleaned = remove_cross_site_lines(_read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id",
        "clean_text AS text",
        "CAST(size(removed_lines) AS BIGINT) AS n_removed_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and reject documents that are short, repetitive or mostly their source's boilerplate."""
    evaluated = judge_quality(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_words"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `plan_standard_mix` uses from each document."""
    return plan_standard_mix(_read_documents(spark, data_dir)).usage()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap with benchmark items, with a digest of the matched item ids."""
    decontaminated = decontaminate(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return decontaminated.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with counts and a digest of the pattern matches."""
    documents = _read_documents(spark, data_dir)
    pattern_matches = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(documents, train_span_model(documents)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        _list_digest(format_spans(pattern_matches)).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the lowest id in its cluster of exact and near duplicates."""
    return classify_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "is_kept"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids to Parquet, read them back, and return each document's offset and checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_tokens(_read_documents(spark, data_dir), output_dir, tokenizer_file, END_ID)
    checksum_udf = arrow_udf(_compute_checksums, "bigint")
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )


def compute_url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Apply `URL_RULES` to every page, falling back to the caller's blocklist when no rule matches."""
    return apply_url_rules(pages.select("page_id", "url"), blocklist, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "is_listed"
    )


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
        SHARDS,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _list_digest(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def _compute_checksums(id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        pa.int64(),
    )
