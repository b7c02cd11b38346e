"""Cluster similar texts that share an LSH band, without enumerating all pairs in a bucket.

Candidates are verified in bounded-size groups (tiles), each of which emits only its connected components. The first
pass compares every text with the leader of each of its buckets, which resolves a near-duplicate cluster of any size
in linear time. The second handles buckets that still contain several clusters, comparing each text outside the
largest cluster (an outsider) with the whole bucket. Bucket sizes are never capped, so no links are lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
    when,
)

from devicebook.llm import arrays
from devicebook.llm.columns import integer_divide
from devicebook.llm.near_duplicates.settings import NearDuplicateSettings
from devicebook.llm.totals import with_prefix_sums
from devicebook.operators.graph import connected_components
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize, materialize_measured

# Per-text overhead added to the shingle count, which limits the number of very short texts in a chunk.
_TEXT_OVERHEAD = 128


def label_components(vectors: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return each `node` in the materialized vectors with a `label`, the node representing its connected component."""
    nodes = vectors.selectExpr(
        "node",
        "node AS label",
        "bands",
        "size",
        "anchor",
        "private / shared AS oddness",
    )
    # Similar texts usually share an anchor, so sorting by it tends to co-locate them in one chunk.
    nodes = materialize(_with_chunks(nodes, ["anchor", "node"], settings), "cards")
    nodes = _merge_labels(
        nodes, _verify_candidates(_build_leader_tiles(nodes), vectors, settings)
    )

    members = nodes.select(
        "node", "label", "size", "anchor", explode("bands").alias("bucket")
    )
    cluster_sizes = members.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = cluster_sizes.agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        count("*").alias("classes"),
    )
    unresolved_buckets = Dimension.stored(
        buckets.filter("classes > 1").drop("classes"), "bucket", "unsettled"
    )
    if not unresolved_buckets.is_empty:
        members = unresolved_buckets.join(members, "inner").withColumn(
            "is_outsider", expr("label != largest")
        )
        tiles = _tiles_with_outsiders(
            materialize(members, "unsettled_members"), settings
        )
        nodes = _merge_labels(
            nodes.select("node", "label"), _verify_candidates(tiles, vectors, settings)
        )
    return nodes.select("node", "label")


def _with_chunks(
    nodes: DataFrame, order_by: list[str], settings: NearDuplicateSettings
) -> DataFrame:
    ordered = with_prefix_sums(nodes, order_by, chunk=col("size") + _TEXT_OVERHEAD)
    return ordered.withColumn(
        "chunk", integer_divide(col("chunk"), settings.chunk_shingles)
    )


def _build_leader_tiles(nodes: DataFrame) -> DataFrame:
    """Group each chunk with its buckets' leaders: the texts with the lowest private-to-shared weight ratio."""
    bucket_chunks = nodes.select(
        "chunk",
        struct("oddness", "node").alias("claim"),
        explode("bands").alias("bucket"),
    )
    bucket_chunks = bucket_chunks.groupBy("bucket", "chunk").agg(
        F.min("claim").alias("claim")
    )
    leaders = bucket_chunks.select(
        "chunk", F.min("claim").over(Window.partitionBy("bucket"))["node"].alias("node")
    )
    tile_members = leaders.unionByName(nodes.select("chunk", "node")).distinct()
    return tile_members.selectExpr(
        "chunk", "chunk AS other_chunk", "node", "node AS label"
    )


def _tiles_with_outsiders(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """For each chunk pair sharing a bucket, group one chunk's outsiders with the bucket's texts in the other."""
    nodes = members.groupBy("node", "size", "anchor").agg(
        F.max("is_outsider").alias("is_ever_outsider")
    )
    chunks = _with_chunks(
        nodes, ["is_ever_outsider", "anchor", "node"], settings
    ).select("node", "chunk")
    member = struct("node", "label")
    aggregations = [
        collect_list(member).alias("all"),
        collect_list(when(col("is_outsider"), member)).alias("out"),
    ]
    bucket_chunks = materialize(
        members.join(chunks, "node").groupBy("bucket", "chunk").agg(*aggregations),
        "cells",
    )

    outsiders = bucket_chunks.filter("size(out) > 0").selectExpr(
        "bucket", "chunk AS other", "out"
    )
    chunk_pairs = Dimension(outsiders, "bucket").join(
        bucket_chunks.drop("out"), "inner"
    )
    return chunk_pairs.selectExpr(
        "least(chunk, other) AS chunk",
        "greatest(chunk, other) AS other_chunk",
        "inline(concat(`all`, out))",
    ).distinct()


def _verify_candidates(
    tiles: DataFrame, vectors: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify each tile and return (`label`, `root`) rows. Labels connected within a tile share a root."""
    tile_vectors = Dimension(vectors.drop("size", "anchor"), "node").join_even(
        materialize(tiles, "tiles"), "inner"
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, settings.cutoff)

    return tile_vectors.groupBy("chunk", "other_chunk").applyInArrow(
        verify_tile, "label bigint, root bigint"
    )


def _link_tile(tile: pa.Table, cutoff: float) -> pa.Table:
    """Link similar texts that share a band, skipping pairs already connected or ruled out by their weight sums."""
    shingles, offsets = arrays.flatten_list_array(tile["shingles"])
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    weights = arrays.flatten_list_array(tile["weights"])[0]
    sizes = np.diff(offsets)
    bands = arrays.flatten_list_array(tile["bands"])[0].reshape(len(tile), -1)
    shared = tile["shared"].to_numpy()
    total = shared + tile["private"].to_numpy()
    labels = tile["label"].to_numpy()
    roots = labels.copy()
    is_pending = np.ones(len(tile), bool)
    dense_weights = np.zeros(len(vocabulary), np.float32)

    for i in np.argsort(total / shared):
        is_pending[i] = False
        max_overlap = np.minimum(shared, shared[i])
        candidates = np.flatnonzero(
            is_pending
            & (roots != roots[i])
            & (max_overlap >= cutoff * (total + total[i] - max_overlap))
        )
        candidates = candidates[(bands[candidates] == bands[i]).any(1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[i], offsets[i + 1])
        candidate_indices = arrays.concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingles[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[shingles[candidate_indices]], weights[candidate_indices]
        )
        dense_weights[shingles[row_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, arrays.sizes_to_offsets(sizes[candidates])[:-1], dtype=float
        )
        linked_roots = np.append(
            roots[
                candidates[overlap >= cutoff * (total[candidates] + total[i] - overlap)]
            ],
            roots[i],
        )
        roots[np.isin(roots, linked_roots)] = linked_roots.min()

    is_merged = np.isin(roots, roots[roots != labels])
    labels, first_indices = np.unique(labels[is_merged], return_index=True)
    return pa.table({"label": labels, "root": roots[is_merged][first_indices]})


def _merge_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge connected labels. Only labels with different roots across tiles need a connected components pass."""
    edges = edges.distinct().withColumn(
        "home", F.min("root").over(Window.partitionBy("label"))
    )
    edges, conflict_count = materialize_measured(
        edges, "links", expr("count_if(root != home)")
    )
    label_mapping = edges.filter("root = home").select("label", "home")
    if conflict_count:
        components = connected_components(
            edges.filter("root != home").selectExpr("root AS a", "home AS b")
        )
        label_mapping = (
            components.renamed(node="home")
            .join(label_mapping)
            .selectExpr("label", "coalesce(component, home) AS home")
        )
    relabeled = (
        Dimension(label_mapping, "label")
        .join(nodes)
        .withColumn("label", coalesce("home", "label"))
    )
    return materialize(relabeled.drop("home"), "cards")
