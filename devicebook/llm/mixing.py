"""Mix sources to target weights by allocating token blocks with the Sainte-Laguë apportionment method.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into fixed-size
blocks. The mix has one slot (`seat`) per block. A source with `n` slots has priority `target / (2n + 1)` for the
next, and slots are assigned in descending priority. Each shard is a contiguous range of slots, so every shard has the
target proportions and rounding errors don't accumulate across shards. A block is then sampled for each slot.

Tokens are words delimited by ASCII whitespace. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from devicebook.llm.columns import (
    WORD,
    document_key,
    text_or_empty,
    integer_divide,
    with_joined_columns_numbered,
)
from devicebook.llm.totals import with_prefix_sums
from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize, materialize_measured, unique_name

_MAX_BLOCK_TOKENS = 2048
_BLOCKS_PER_SOURCE = 1000
# Fractional document counts use fixed-point integers so that their sums don't depend on partitioning.
_FIXED_POINT_SCALE = 2**20


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix; see `plan_mix`.

    In its tables, `origin` is the source wrapped in a struct to make a null-safe join key,
    and `copy` is the row number among duplicates with the same id, source and text.
    """

    documents: DataFrame
    block_tokens: int
    _layout: DataFrame
    _seats: DataFrame
    _pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` allocated per `shard` and `source`."""
        return self._seats.groupBy("shard", "origin.source").agg(
            count("*").alias("blocks")
        )

    def pieces(self) -> DataFrame:
        """Return the word range [`first_word`, `end_word`) to load from each `doc_id`, per `shard` and `seat`."""
        return self._pieces.select(
            "shard",
            "seat",
            "origin.source",
            "key.doc_id",
            "epoch",
            "first_word",
            "end_word",
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        return self._taken().select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as whole input rows, each repeated `taken / size` times, rounded up or down.

        Within a source, documents are rounded in size order with the remainder carried forward. This avoids
        length bias and bounds the source's word count error by the size of its longest document.
        """
        scaled_count = expr(f"taken * {_FIXED_POINT_SCALE} div size")
        sampled = materialize(
            self._taken()
            .filter("taken > 0")
            .select("key", "copy", "origin", "size", "taken"),
            "taken",
        )
        cumulative = with_prefix_sums(
            sampled, ["size", "key", "copy"], ["origin"], before=scaled_count
        )
        offset = col("before") + _FIXED_POINT_SCALE // 2
        rounded = integer_divide(
            offset + scaled_count, _FIXED_POINT_SCALE
        ) - integer_divide(offset, _FIXED_POINT_SCALE)
        repeat_counts = cumulative.groupBy("key").agg(
            F.sum(rounded).cast("int").alias("times")
        )
        copies_col = unique_name("copies")

        def build_copies_column(
            matched: Column, duplicate_index: Column
        ) -> dict[str, Column]:
            return {
                copies_col: array_repeat(
                    duplicate_index, when(duplicate_index == 0, matched["times"])
                )
            }

        joined = with_joined_columns_numbered(
            self.documents, document_key("source"), repeat_counts, build_copies_column
        )
        return joined.withColumn(copies_col, explode(copies_col)).drop(copies_col)

    def _taken(self) -> DataFrame:
        word_counts = self._pieces.groupBy("key", "copy").agg(
            F.sum(col("end_word") - col("first_word")).alias("taken")
        )
        return self._layout.join(word_counts, ["key", "copy"], "left").fillna(
            0, ["taken"]
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    shards: int = 8,
    block_tokens: int | None = None,
    seed: int = 0,
) -> MixPlan:
    """Select the document word ranges that make up the mix. The plan is deterministic given the rows and seed.

    Null is treated as a regular source. Sources without a positive weight and documents without words are not sampled.
    Duplicate rows count as separate documents. Priority ties are broken by source sort order.

    Args:
        documents: Rows with `doc_id`, `text` and `source`.
        weights: Rows of `source` and `weight`. Multiple weights for the same source are summed.
        volume: The size of the mix as a multiple of the corpus size.
        max_epochs: Maximum times a word may be sampled. A source's shortfall is redistributed to the others by weight.
        shards: The number of shards. Shard sizes differ by at most one block.
        block_tokens: Tokens per block. Defaults to 2,048, or fewer if the average source would have under
            1,000 blocks. A source deviates from its target by about one block at most.
        seed: Random seed for document ordering and block sampling.
    """
    if (
        volume < 0
        or max_epochs < 1
        or shards < 1
        or (block_tokens is not None and block_tokens < 1)
    ):
        raise ValueError(
            "volume can't be negative, and max_epochs, shards and block_tokens must be positive"
        )
    doc_sizes, corpus_size = materialize_measured(
        _compute_document_sizes(documents), "sizes", coalesce(F.sum("size"), lit(0))
    )
    sources = Dimension.stored(
        _compute_source_targets(doc_sizes, weights, volume * corpus_size, max_epochs),
        "origin",
        "targets",
    )
    total_tokens, source_count = sources.rows.agg(
        coalesce(F.sum("target"), lit(0.0)), count("*")
    ).first()
    if block_tokens is None:
        block_tokens = min(
            _MAX_BLOCK_TOKENS,
            max(1, int(total_tokens / (_BLOCKS_PER_SOURCE * max(1, source_count)))),
        )

    doc_order = [xxhash64(lit(seed), "key", "copy"), "key", "copy"]
    layout = with_prefix_sums(
        sources.join(doc_sizes, "inner"), doc_order, ["origin"], start=col("size")
    )
    layout = materialize(layout, "layout")
    segments = _split_into_blocks(layout, max_epochs, block_tokens)
    blocks = segments.filter("opens_block").select(
        "origin", "target", "block", "epoch", "is_short"
    )

    slots = apportion(
        blocks.selectExpr("origin", "target", "block AS turn"),
        round(total_tokens / block_tokens),
        shards,
    )
    # Exhaust each epoch of a source before starting the next, and sample its single partial block last.
    sample_order = [
        "is_short",
        "epoch",
        xxhash64(lit(seed), "origin", "block"),
        "block",
    ]
    ranked_blocks = with_prefix_sums(
        blocks, sample_order, ["origin"], turn=lit(1)
    ).select("origin", "block", "turn")
    sampled_blocks = slots.join(ranked_blocks, ["origin", "turn"])
    return MixPlan(
        documents,
        block_tokens,
        layout,
        slots,
        segments.join(sampled_blocks, ["origin", "block"]),
    )


def apportion(candidates: DataFrame, slot_count: int, shards: int) -> DataFrame:
    """Assign a `seat` and `shard` to the top-priority rows of `origin`, `target` and `turn` (slots already held)."""
    quotient = col("target") / (2 * col("turn") + 1)
    ranked = with_prefix_sums(
        candidates, [quotient.desc(), "origin", "turn"], seat=lit(1)
    )
    shard = integer_divide(col("seat") * shards, max(1, slot_count)).cast("int")
    return ranked.filter(col("seat") < slot_count).select(
        "origin", "turn", "seat", shard.alias("shard")
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through `pattern`, with sources sorted by code point and nulls last."""
    sources = materialize(documents.select("source").distinct(), "sources")
    ranked = with_prefix_sums(sources, [asc_nulls_last("source")], rank=lit(1))
    weight = array(*map(lit, pattern))[(col("rank") % len(pattern)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    doc_sizes = documents.select(
        document_key("source").alias("key"),
        struct(col("source").alias("source")).alias("origin"),
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
    )
    return doc_sizes.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("origin"))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each origin's `source_size` and `target`: its weight times a common scale, capped at its capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each prefix of that order, assumed
    saturated, gives a lower bound on the scale. The bound is exact for the correct prefix, so take the maximum.
    """
    source_weights = weights.filter(col("weight") > 0).groupBy(
        struct("source").alias("origin")
    )
    source_weights = source_weights.agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources, total_weight = materialize_measured(
        sources, "weighed", coalesce(F.sum("weight"), lit(0.0))
    )

    capacity = col("source_size") * max_epochs
    weight = col("weight")
    ordered = with_prefix_sums(
        sources.filter(weight > 0),
        [capacity / weight, "origin"],
        given=capacity,
        spent=weight,
    )
    scale = ordered.agg(
        F.max((budget - col("given")) / greatest(total_weight - col("spent"), weight))
    ).first()[0]
    uncapped_target = coalesce(weight, lit(0.0)) * (scale or 0.0)
    return sources.select(
        "origin",
        "source_size",
        least(capacity.cast("double"), uncapped_target).alias("target"),
    )


def _split_into_blocks(
    layout: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Split documents at the block boundaries of their source's token stream, returning one row per segment."""
    documents = layout.filter("size > 0 AND target > 0")
    documents = documents.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    doc_start = col("epoch") * col("source_size") + col("start")
    block_ids = sequence(
        integer_divide(doc_start, block_tokens),
        integer_divide(doc_start + col("size") - 1, block_tokens),
    )
    block_start = col("block") * block_tokens
    return documents.withColumn("block", explode(block_ids)).withColumns(
        {
            "first_word": greatest(block_start - doc_start, lit(0)),
            "end_word": least(block_start + block_tokens - doc_start, col("size")),
            "opens_block": block_start >= doc_start,
            "is_short": block_start + block_tokens > col("source_size") * max_epochs,
        }
    )
