"""Match each probe token set to one stored set that meets a Jaccard similarity threshold.

Two sets are compared only if they match on a MinHash LSH band and pass a prefix filter: they must share one of their
rarest tokens, as all similar sets do. The filters are complementary: rare tokens separate sets generated from the same
template, and bands separate sets drawn from the same small vocabulary.

Each probe is first compared only with the smallest stored set in each of its blocks, which resolves clusters of similar
sets in linear time. Unmatched probes are then compared once with each set in their blocks. Block sizes are not capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from devicebook.operators.joins import Dimension
from devicebook.sources.scratch import materialize, materialize_counted

# Bands are sized so that a pair at the threshold matches on a given band with at most this probability.
_BAND_AGREEMENT = 0.2


@dataclass(frozen=True)
class SimilarityMatches:
    """The matched `pairs` (`id`, `similarity`, `partner`) and the number of `comparisons` performed."""

    pairs: DataFrame
    comparisons: int


def find_similar_pairs(
    sets_df: DataFrame, threshold: Fraction, false_negative_rate: float = 0.01
) -> SimilarityMatches:
    """Find a similar stored set for each probe that has one. Reported similarities are exact.

    `sets_df` is scanned several times. It has a unique `id`, distinct `tokens`, and `is_probe` (false for stored sets).
    A pair exactly at the threshold is missed with probability `false_negative_rate`; more similar pairs far less often.
    """
    shared_sets = Dimension.stored(
        _build_shared_token_sets(sets_df, threshold), "id", "cores"
    )
    blocks_df = materialize(
        _assign_blocks(shared_sets.rows, threshold, false_negative_rate), "blocks"
    )
    probes_df = blocks_df.filter("is_probe")
    stored_df = blocks_df.filter("NOT is_probe")

    smallest_sets_df = (
        stored_df.groupBy("block")
        .agg(F.min(struct("size", "id", "reach")).alias("set"))
        .select("block", "set.*")
    )
    first_pass = _find_best_matches(probes_df, smallest_sets_df, shared_sets, threshold)
    second_pass = _find_best_matches(
        probes_df.join(first_pass.pairs, "id", "left_anti"),
        stored_df,
        shared_sets,
        threshold,
    )
    return SimilarityMatches(
        first_pass.pairs.unionByName(second_pass.pairs),
        first_pass.comparisons + second_pass.comparisons,
    )


def _build_shared_token_sets(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's `size` and `core`: hashes of its tokens found in both probe and stored sets, rarest first.

    Build numbers make most agents unique but are filtered out here, so many stored sets have the same `core`.
    These are deduplicated by keeping the smallest set, since it is the most similar to every probe.
    """
    tokens_df = sets_df.selectExpr(
        "id", "is_probe", "size(tokens) AS size", "explode_outer(tokens) AS token"
    )
    tokens_df = tokens_df.filter(isnotnull("token")).withColumn(
        "token", xxhash64("token")
    )
    vocabulary_df = (
        tokens_df.groupBy("token")
        .agg(
            count_if("is_probe").alias("probes"),
            count_if(~col("is_probe")).alias("stored"),
        )
        .filter("probes > 0 AND stored > 0")
    )
    return (
        Dimension.stored(vocabulary_df.drop("probes"), "token", "vocabulary")
        .join_scanned(tokens_df, "inner")
        .groupBy("id", "is_probe", "size")
        .agg(sort_array(collect_list(struct("stored", "token")))["token"].alias("core"))
        .filter(size("core") >= _min_overlap(threshold))
        .groupBy("core", "is_probe", when(col("is_probe"), col("id")))
        .agg(min_by("id", "size").alias("id"), F.min("size").alias("size"))
        .select("id", "is_probe", "size", "core")
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of tokens that a set must share with any match."""
    return ceil(col("size") * threshold.numerator / threshold.denominator).cast("int")


def _max_candidate_size(overlap: Column, threshold: Fraction) -> Column:
    """Return the largest candidate size that meets the threshold given `overlap` shared tokens."""
    return floor(
        overlap * (threshold.numerator + threshold.denominator) / threshold.numerator
    ) - col("size")


def _assign_blocks(
    shared_sets_df: DataFrame, threshold: Fraction, false_negative_rate: float
) -> DataFrame:
    """Assign each set to one `block` per band and prefix token (one that could be the first shared with a match).

    Earlier tokens count as not shared, which bounds `reach`: the maximum size of a matching set.
    """
    similarity = min(float(threshold), 0.95)
    rows_per_band = math.ceil(math.log(_BAND_AGREEMENT, similarity))
    band_count = math.ceil(math.log(false_negative_rate, 1 - similarity**rows_per_band))
    # Shuffle once, while each set is a single row. Rows fan out after this, so AQE must not coalesce the partitions.
    shared_sets_df = shared_sets_df.repartition(
        int(shared_sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )

    # Tokens outside `core` still lower the similarity, so the MinHash includes unique placeholders for them.
    placeholders_sql = "transform(array_repeat(0, size - size(core)), (_, number) -> xxhash64(core, is_probe, number))"
    prefix_tokens = F.slice("core", 1, size("core") - _min_overlap(threshold) + 1)
    prefixes_df = shared_sets_df.select(
        "*", posexplode(prefix_tokens).alias("passed", "token")
    )
    prefixes_df = prefixes_df.withColumn(
        "reach", _max_candidate_size(size("core") - col("passed"), threshold)
    ).drop("core")
    return (
        shared_sets_df.selectExpr(
            "id", f"explode(concat(core, {placeholders_sql})) AS token"
        )
        .withColumn("band_no", explode(sequence(lit(1), lit(band_count))))
        .groupBy("id", "band_no")
        .agg(
            xxhash64(
                *[
                    F.min(xxhash64("token", "band_no", lit(row)))
                    for row in range(rows_per_band)
                ]
            ).alias("band")
        )
        .join(prefixes_df, "id")
        .select(
            xxhash64("band", "token").alias("block"), "id", "is_probe", "size", "reach"
        )
    )


def _find_best_matches(
    probes_df: DataFrame,
    stored_df: DataFrame,
    shared_sets: Dimension,
    threshold: Fraction,
) -> SimilarityMatches:
    """Find each probe's best match among the stored sets in its blocks. Pairs are deduplicated before comparison."""
    stored_blocks = Dimension(
        stored_df.selectExpr("block", "struct(id, size, reach) AS other"), "block"
    )
    candidates_df = stored_blocks.join(probes_df, "inner").filter(
        "reach >= other.size AND other.reach >= size"
    )
    candidates_df, candidate_count = materialize_counted(
        candidates_df.selectExpr("id", "other.id AS partner").distinct(), "candidates"
    )

    candidate_sets = Dimension(
        shared_sets.rows.selectExpr("id AS partner", "struct(size, core) AS other"),
        "partner",
        shared_sets.size,
    )
    overlap = size(array_intersect("core", "other.core"))
    pairs_df = shared_sets.join_even(
        candidate_sets.join(candidates_df, "inner"), "inner"
    )
    pairs_df = pairs_df.filter(
        col("other.size") <= _max_candidate_size(overlap, threshold)
    )
    best_match = F.max(
        struct(
            (overlap / (col("size") + col("other.size") - overlap)).alias("similarity"),
            "partner",
        )
    )
    return SimilarityMatches(
        materialize(
            pairs_df.groupBy("id").agg(best_match.alias("best")).select("id", "best.*"),
            "partners",
        ),
        candidate_count,
    )
