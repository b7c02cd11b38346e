"""A Bloom filter stored as a table of 256-bit blocks.

All bits for a key are in one block, so the filter is built with an aggregation and queried with a join on the
block number, both evenly distributed. The full filter never has to fit on a single machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

# A block and its number take 40 bytes: about 3 bytes per key, for a false positive rate of about 1 in 2,000.
KEYS_PER_BLOCK = 13
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a filter from the non-null keys. Each block includes `block_count`, so the table is self-contained."""
    hashes_df = df.filter(isnotnull(key)).select(xxhash64(key).alias("_hash"))
    approx_key_count = hashes_df.agg(approx_count_distinct("_hash")).collect()[0][0]
    block_count = max(1, math.ceil(approx_key_count / KEYS_PER_BLOCK))
    word_aggs = [
        bit_or(_mask(word_index)).alias(word_col)
        for word_index, word_col in enumerate(_WORD_COLUMNS)
    ]
    blocks_df = hashes_df.groupBy(_block_no(block_count).alias("block_no")).agg(
        *word_aggs
    )
    return blocks_df.withColumn("block_count", lit(block_count).cast("long"))


def might_contain(
    blocks_df: DataFrame, df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Test distinct keys for membership, adding `output_col`, which is false only if the key is definitely absent."""
    first_block = blocks_df.select("block_count").first()
    block_no = _block_no(first_block.block_count if first_block else 1)
    probes_df = df.withColumn("_hash", xxhash64(key)).withColumn("block_no", block_no)
    all_bits_set = isnotnull("block_count")
    for word_index, word_col in enumerate(_WORD_COLUMNS):
        all_bits_set &= col(word_col).bitwiseAND(_mask(word_index)) == _mask(word_index)
    return probes_df.join(blocks_df, "block_no", "left").select(
        *df.columns, all_bits_set.alias(output_col)
    )


def _block_no(block_count: int) -> Column:
    return pmod(xxhash64("_hash"), lit(block_count))


def _mask(word_index: int) -> Column:
    """Return a word's bitmask, with two bit positions taken from separate 6-bit segments of the hash."""
    shifts = (12 * word_index, 12 * word_index + 6)
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
        )
    )
