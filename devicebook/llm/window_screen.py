"""A Bloom filter of test items' word n-grams, which rules out most uncontaminated texts in a single pass.

It uses about one byte per byte of item text, a small fraction of the memory that the items' automata need.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa

from devicebook.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, hash_words

_NUM_HASHES = 8


def add_windows(
    bloom_filter: np.ndarray, items: pa.LargeBinaryArray, window_size: int
) -> set[int]:
    """Insert each n-gram of `window_size` words, or the whole item if shorter. Return the inserted n-gram lengths."""
    word_hashes, offsets = hash_words(items)
    word_counts, lengths = np.diff(offsets), set()
    for length, ngram_hashes in _iter_ngram_hashes(word_hashes, window_size):
        item_indices = np.flatnonzero(np.minimum(word_counts, window_size) == length)
        if not len(item_indices):
            continue
        lengths.add(length)
        hashes = ngram_hashes[
            concat_ranges(offsets[item_indices], word_counts[item_indices] - length + 1)
        ]
        for probe in range(_NUM_HASHES):
            np.bitwise_or.at(
                bloom_filter, *_get_bit_positions(hashes, probe, len(bloom_filter))
            )
    return lengths


def might_contain_window(
    bloom_filter: np.ndarray, lengths: Collection[int], texts: pa.LargeBinaryArray
) -> np.ndarray:
    """Return a boolean per text, false only if the text definitely contains none of the inserted n-grams."""
    word_hashes, offsets = hash_words(texts)
    is_candidate = np.zeros(len(texts), bool)
    for length, ngram_hashes in _iter_ngram_hashes(
        word_hashes, max(lengths, default=0)
    ):
        if length not in lengths:
            continue
        starts = np.arange(len(ngram_hashes))
        for probe in range(_NUM_HASHES):
            byte_indices, bit_masks = _get_bit_positions(
                ngram_hashes[starts], probe, len(bloom_filter)
            )
            starts = starts[bloom_filter[byte_indices] & bit_masks != 0]
        is_candidate[np.searchsorted(offsets, starts, "right") - 1] = True
    return is_candidate


def _iter_ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to `max_length`, with the hash of the n-gram starting at each position."""
    ngram_hashes = word_hashes
    for length in range(1, max_length + 1):
        yield length, ngram_hashes
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[length:]


def _get_bit_positions(
    hashes: np.ndarray, probe: int, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_hashes = mix64(hashes + np.uint64(probe))
    return (probe_hashes >> np.uint64(3)) % np.uint64(num_bytes), np.uint8(1) << (
        probe_hashes & np.uint64(7)
    ).astype(np.uint8)
