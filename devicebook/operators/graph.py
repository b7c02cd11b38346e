"""Graph traversals whose iteration count is logarithmic in the length of the longest chain.

Each iteration is written to scratch storage, which truncates the lineage and measures the next join's input size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, expr

from devicebook.operators.joins import Dimension


def connected_components(edges_df: DataFrame) -> Dimension:
    """Return each `node` with its `component`, given undirected edges between integer IDs `a` and `b`.

    A component is labelled with one of its node IDs. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node takes the label of the neighbour with the lowest hash, which on average
    merges at least a quarter of the nodes regardless of topology. Map-side aggregation handles the
    skew from high-degree nodes, and the graph shrinks with every iteration.
    """
    bidirectional_edges_df = edges_df.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)"
    )
    graph = Dimension.stored(bidirectional_edges_df.distinct(), "node", "graph")
    label_history = []
    for seed in count():
        labels = graph.narrowed(_find_min_hash_neighbour(graph.rows, seed))
        label_history.append(labels)
        graph = Dimension.stored(_contract_edges(graph.rows, labels), "node", "graph")
        if graph.is_empty:
            break

    # Resolve labels in reverse order, so each join is only as large as that iteration's graph.
    components = label_history.pop()
    for labels in reversed(label_history):
        resolved_df = components.renamed(node="component", component="final").join(
            labels.rows
        )
        components = labels.narrowed(
            resolved_df.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _find_min_hash_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash ID among itself and its neighbours. Integer IDs have no hash collisions."""
    # Passing the seed as a string keeps it out of the generated code, so every iteration can reuse that code.
    min_hash_node_sql = (
        f"if(xxhash64('{seed}', node) < xxhash64('{seed}', neighbour), node, neighbour)"
    )
    candidates_df = edges_df.selectExpr("node", f"{min_hash_node_sql} AS offer")
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64('{seed}', offer)) AS component")
    )


def _contract_edges(edges_df: DataFrame, labels: Dimension) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicates."""
    relabelled_df = labels.join(edges_df)
    relabelled_df = labels.renamed(node="neighbour", component="other").join(
        relabelled_df, keys_like=edges_df
    )
    return (
        relabelled_df.filter("component != other")
        .selectExpr("component AS node", "other AS neighbour")
        .distinct()
    )


def find_chain_ends(edges_df: DataFrame) -> DataFrame:
    """Add the chain's `end` and the number of `steps` to it, given acyclic edges (`node`, `next`), one per node.

    Uses pointer jumping: each iteration extends an unresolved path by the full path from its current end node.
    """
    paths = edges_df.selectExpr(
        "node", "next", "next AS end", "1 AS steps", "true AS is_open"
    )
    paths = Dimension.stored(paths, "node", "paths")
    while True:
        successor_paths = paths.narrowed(paths.rows.drop("next")).renamed(
            node="end", end="far_end", steps="more_steps", is_open="stays_open"
        )
        extended_df = successor_paths.join(paths.rows.filter("is_open")).selectExpr(
            "node",
            "next",
            "coalesce(far_end, end) AS end",
            "steps + coalesce(more_steps, 0) AS steps",
            "coalesce(stays_open, false) AS is_open",
        )
        observation = Observation()
        updated_df = extended_df.unionByName(paths.rows.filter("NOT is_open"))
        paths = Dimension.stored(
            updated_df.observe(observation, count_if("is_open").alias("open")),
            "node",
            "paths",
        )
        if not observation.get["open"]:
            return paths.rows.drop("is_open")
