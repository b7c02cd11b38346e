"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the corpus tables. Every stage except the last returns the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from devicebook.llm.decontamination import decontaminate
from devicebook.llm.jobs import SHARDS, plan_standard_mix
from devicebook.llm.near_duplicates.classes import classify_near_duplicates
from devicebook.llm.quality import judge_quality
from devicebook.llm.sharding import shard_documents
from devicebook.llm.tables import read_corpus_table
from devicebook.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones, and strip boilerplate lines."""
    passing_docs = judge_quality(docs).filter("kept")
    cleaned_docs = passing_docs.withColumns(
        {"text": col("clean_text"), "n_chars": length("clean_text").cast("long")}
    )
    return cleaned_docs.select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest ID in each cluster of exact and near duplicates."""
    return classify_near_duplicates(docs).filter("is_kept").select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Removing only the question could still leak its answer."""
    benchmark_items = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        decontaminate(docs, benchmark_items, max_coverage=0.0)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero, one or two times with its original ID."""
    return plan_standard_mix(docs).whole_documents().select(*DOCUMENT_COLUMNS)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns. All copies of a document are assigned to the same shard."""
    return shard_documents(docs.select(*DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
