"""Cluster documents into groups of exact and near duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from devicebook.llm.columns import (
    document_key,
    text_digest,
    text_or_empty,
    with_joined_columns_numbered,
)
from devicebook.llm.near_duplicates.linking import label_components
from devicebook.llm.near_duplicates.settings import NearDuplicateSettings
from devicebook.llm.near_duplicates.vectors import build_sketched_vectors
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Per-row overhead added to the text size, which limits the number of very short texts in a block.
_ROW_OVERHEAD_BYTES = 128


def classify_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Add `class_id`, the lowest `doc_id` in each duplicate cluster, and `is_kept`, true for one row per cluster.

    Identical texts share a cluster. Distinct texts are linked if the weighted Jaccard similarity of their shingles
    meets the threshold, and clusters are the connected components. A shingle's weight is `(1 + ln(tf)) * idf`,
    where `tf` is its count in the text. Word comparison ignores ASCII case and punctuation.

    Null and empty texts form one cluster; other texts without words match only exact duplicates. Null ids sort
    first. Among identical rows, at most one is kept.
    """
    size_bytes = F.sum(octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES).alias(
        "bytes"
    )
    doc_digests = documents.groupBy(
        document_key().alias("key"), text_digest().alias("digest")
    ).agg(size_bytes)
    doc_digests, total_bytes = materialize_measured(
        doc_digests, "members", coalesce(F.sum("bytes"), lit(0))
    )
    nodes = doc_digests.groupBy("digest").agg(F.min("key").alias("key"))
    nodes, node_count = materialize_counted(
        nodes.withColumn("node", monotonically_increasing_id()), "texts"
    )

    keyed_texts = documents.select(document_key().alias("key"), "text")
    vectors = materialize(
        build_sketched_vectors(keyed_texts, nodes, node_count, total_bytes, settings),
        "vectors",
    )
    components = materialize(
        label_components(vectors, settings).join(nodes, "node"), "linked"
    )
    canonical_keys = Dimension(
        components.groupBy("label").agg(F.min("key").alias("first")), "label"
    ).join(components, "inner")
    canonical_keys = nodes.join(canonical_keys.select("node", "first"), "node", "left")
    canonical_keys = Dimension(
        canonical_keys.select("digest", coalesce("first", "key").alias("first")),
        "digest",
    )
    duplicates = (
        canonical_keys.join(doc_digests, "inner")
        .filter("key != first")
        .select("key", "first.doc_id")
    )

    def build_output_columns(
        canonical: Column, duplicate_index: Column
    ) -> dict[str, Column]:
        class_id = when(canonical.isNull(), col("doc_id")).otherwise(
            canonical["doc_id"]
        )
        return {
            "class_id": class_id,
            "is_kept": canonical.isNull() & (duplicate_index == 0),
        }

    return with_joined_columns_numbered(
        documents, document_key(), duplicates, build_output_columns
    )
