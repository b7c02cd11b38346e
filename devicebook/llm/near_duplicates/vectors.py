"""TF-IDF vectors over word shingles, with document frequencies computed across all distinct texts.

One row per shingle would be many times the corpus size, so texts are hash-partitioned into bounded-size blocks and
shingles into the same number of ranges. Each block emits one packed row of counts per range and receives the totals
for shingles that occur in multiple texts. Even a shingle present in every text costs only one entry per block.

Shingles unique to one text can't contribute to an intersection, so their weights are summed into one `private`
weight per text. This preserves both weighted Jaccard similarity and MinHash collision probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from devicebook.llm import arrays
from devicebook.llm.near_duplicates.sampling import compute_band_keys
from devicebook.llm.near_duplicates.settings import NearDuplicateSettings

# A shingle id is its range followed by five bytes. The number of ranges grows with the corpus, which keeps the id
# collision rate at about one in a million shingles.
_TAIL_BYTES = 5
_TAIL_BITS = 8 * _TAIL_BYTES
_MAX_RANGES = 2 ** (63 - _TAIL_BITS)
_UNSHARED_FLAG = 2**63

_COUNTS_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "block": pa.int32(),
        "tails": pa.binary(),
        "counts": pa.list_(pa.int32()),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shingles": pa.list_(pa.int64()),
        "totals": pa.list_(pa.int64()),
    }
)
_VECTORS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "shared": pa.float64(),
        "private": pa.float64(),
        "size": pa.int64(),
        "anchor": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }
)


def build_sketched_vectors(
    documents: DataFrame,
    nodes: DataFrame,
    node_count: int,
    total_bytes: int,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Build the TF-IDF vector and LSH band keys of each text with enough shared weight to reach the threshold.

    Args:
        documents: The `key` and `text` of all documents.
        nodes: The `key` of one document per distinct text, with a unique `node` id.
        node_count: The number of distinct texts.
        total_bytes: The size of `documents`.
        settings: Shingling, weighting and banding settings.

    Returns:
        Rows of `node`, the sorted `shingles` shared with other texts, their `weights`, count (`size`) and minimum
        (`anchor`), the `shared` and `private` weight sums, and `bands`.
    """
    block_count = max(1, math.ceil(total_bytes / settings.block_bytes))
    id_count = min(block_count, _MAX_RANGES) << _TAIL_BITS

    def assign_blocks(df: DataFrame, value_col: str) -> DataFrame:
        # The key includes the document id, so duplicate texts are spread across blocks.
        return df.select(
            pmod(xxhash64("key"), lit(block_count)).cast("int").alias("block"),
            "key.content",
            value_col,
        )

    def count_shingles(texts: pa.Table, block_nodes: pa.Table) -> pa.Table:
        shingled = _iter_shingle_counts(
            texts, block_nodes, settings.shingle_words, id_count
        )
        return _count_block_shingles(
            texts["block"][0].as_py(), [shingles for _, shingles, _ in shingled]
        )

    def vectorize_block(texts: pa.Table, nodes_and_totals: pa.Table) -> pa.Table:
        is_node = nodes_and_totals["node"].is_valid()
        shingled = _iter_shingle_counts(
            texts, nodes_and_totals.filter(is_node), settings.shingle_words, id_count
        )
        return _build_block_vectors(
            list(shingled),
            nodes_and_totals.filter(pc.invert(is_node)),
            node_count,
            settings,
        )

    def partition_and_group(df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(block_count, partition_col).groupBy(partition_col)

    # Both passes read the same shuffle output for the texts.
    counts = partition_and_group(assign_blocks(documents, "text"), "block").cogroup(
        partition_and_group(assign_blocks(nodes, "node"), "block")
    )
    counts = counts.applyInArrow(count_shingles, from_arrow_schema(_COUNTS_SCHEMA))
    totals = partition_and_group(counts, "range").applyInArrow(
        _sum_range_counts, from_arrow_schema(_TOTALS_SCHEMA)
    )
    nodes_and_totals = assign_blocks(nodes, "node").unionByName(
        totals, allowMissingColumns=True
    )
    cogrouped = partition_and_group(assign_blocks(documents, "text"), "block").cogroup(
        partition_and_group(nodes_and_totals, "block")
    )
    return cogrouped.applyInArrow(vectorize_block, from_arrow_schema(_VECTORS_SCHEMA))


def _iter_shingle_counts(
    texts: pa.Table, nodes: pa.Table, shingle_words: int, id_count: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Yield (row, sorted distinct shingles, counts) for each node whose text contains words."""
    rows = iter(nodes.select(["node", "content"]).to_pylist())
    node_texts = texts["text"].take(
        pc.index_in(nodes["content"], texts["content"].combine_chunks())
    )
    for text_slice in arrays.iter_text_slices(node_texts):
        hashes, offsets = arrays.hash_words(text_slice)
        for words, row in zip(np.split(hashes, offsets[1:-1]), rows):
            if len(words):
                yield row, *np.unique(
                    _hash_shingles(words, shingle_words) % np.uint64(id_count),
                    return_counts=True,
                )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    shingle_count = max(1, len(word_hashes) - width + 1)
    combined = word_hashes[:shingle_count]
    for shift in range(1, min(width, len(word_hashes))):
        combined = (
            combined * arrays.GOLDEN_GAMMA + word_hashes[shift : shift + shingle_count]
        )
    return arrays.mix64(combined)


def _count_block_shingles(block_id: int, shingle_sets: list[np.ndarray]) -> pa.Table:
    """Count each shingle's document frequency within a block, returning one packed row per range."""
    shingles, counts = np.unique(
        np.concatenate([np.empty(0, "<u8"), *shingle_sets]), return_counts=True
    )
    ranges = shingles >> np.uint64(_TAIL_BITS)
    offsets = np.append(np.flatnonzero(arrays.is_first(ranges)), len(ranges))
    tails = shingles.view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES].flatten()
    columns = [
        ranges[offsets[:-1]],
        np.full(len(offsets) - 1, block_id),
        arrays.binary_array(tails, offsets * _TAIL_BYTES),
        arrays.list_array(counts, offsets),
    ]
    return pa.table(columns, _COUNTS_SCHEMA.names).cast(_COUNTS_SCHEMA)


def _sum_range_counts(reports: pa.Table) -> pa.Table:
    """Sum a range's partial counts and return each block's shared shingles with their global document frequencies."""
    counts, offsets = arrays.flatten_list_array(reports["counts"])
    tails, _ = arrays.bytes_and_offsets(
        reports["tails"].cast(pa.large_binary()).combine_chunks()
    )
    shingles = np.full(len(counts), reports["range"][0].as_py() << _TAIL_BITS, "<i8")
    shingles.view(np.uint8).reshape(-1, 8)[:, :_TAIL_BYTES] = tails.reshape(
        -1, _TAIL_BYTES
    )

    sorted_ids = np.sort(shingles)
    shared_ids = np.unique(
        np.concatenate([sorted_ids[~arrays.is_first(sorted_ids)], shingles[counts > 1]])
    )
    indices = arrays.find_indices(shingles, shared_ids)
    matched = np.flatnonzero(indices >= 0)
    totals = np.bincount(indices[matched], counts[matched]).astype(np.int64)[
        indices[matched]
    ]
    offsets = np.searchsorted(matched, offsets)
    columns = [
        reports["block"],
        arrays.list_array(shingles[matched], offsets),
        arrays.list_array(totals, offsets),
    ]
    return pa.table(columns, schema=_TOTALS_SCHEMA).filter(np.diff(offsets) > 0)


def _build_block_vectors(
    shingled: list[tuple[dict, np.ndarray, np.ndarray]],
    doc_freqs: pa.Table,
    text_count: int,
    settings: NearDuplicateSettings,
) -> pa.Table:
    """Build vectors for a block's texts, skipping those with too much private weight to match any other text."""
    shared_ids, totals = (
        arrays.flatten_list_array(doc_freqs[name])[0] for name in ("shingles", "totals")
    )
    # The last entry is the IDF for unshared shingles, whose lookup index is -1.
    idf = 1 + np.log(
        (text_count + settings.idf_smoothing)
        / (np.append(totals, 1) + settings.idf_smoothing)
    )
    all_shingles = np.concatenate(
        [np.empty(0, np.uint64), *(shingles for _, shingles, _ in shingled)]
    )
    all_indices = arrays.find_indices(all_shingles.view(np.int64), shared_ids)
    end_offsets = np.cumsum(
        [len(shingles) for _, shingles, _ in shingled], dtype=np.int64
    )

    vectors = []
    for (row, shingles, counts), indices in zip(
        shingled, np.split(all_indices, end_offsets)
    ):
        weights = ((1 + np.log(counts)) * idf[indices]).astype(np.float32)
        is_shared = indices >= 0
        shared = weights[is_shared].sum(dtype=float)
        private = weights[~is_shared].sum(dtype=float)
        if not shared or shared < settings.cutoff * (shared + private):
            continue
        features, feature_weights = shingles, weights = (
            shingles[is_shared],
            weights[is_shared],
        )
        if private:
            features = np.append(
                shingles, np.uint64(row["content"] % _UNSHARED_FLAG + _UNSHARED_FLAG)
            )
            feature_weights = np.append(weights, np.float32(private))
        bands = compute_band_keys(
            features, feature_weights, settings.bands, settings.band_rows
        )
        shingles = shingles.view(np.int64)
        vectors.append(
            (
                row["node"],
                shingles,
                weights,
                shared,
                private,
                len(shingles),
                shingles[0],
                bands,
            )
        )
    return pa.Table.from_struct_array(pa.array(vectors, pa.struct(_VECTORS_SCHEMA)))
