"""Improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import numpy as np

from devicebook.llm.arrays import GOLDEN_GAMMA, mix64

# Small enough for each batch's arrays to fit in the CPU cache.
_FEATURE_BATCH_SIZE = 64


def weighted_minhash(
    features: np.ndarray, weights: np.ndarray, sample_count: int
) -> np.ndarray:
    """Compute MinHash samples of a positively weighted set. Collision probability equals weighted Jaccard similarity.

    Each sample hashes the selected feature and its weight rounded down to a random grid. Random values are derived
    by hashing the feature and sample index, so they are consistent across sets without being stored.
    """
    columns = np.arange(sample_count)
    seeds = mix64(np.arange(1, 3 * sample_count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    min_scores = np.full(sample_count, np.inf, np.float32)
    samples = np.zeros(sample_count, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        uniform = _bits_to_uniform(mix64(features[batch, None] ^ seeds)).reshape(
            -1, 6, sample_count
        )
        spacing = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        shift = uniform[:, 4]
        step = np.floor(
            np.log(weights[batch, None], dtype=np.float32) / spacing + shift
        )
        scores = np.log(scale) - spacing * (step - shift + 1)

        min_indices = scores.argmin(0)
        batch_samples = mix64(features[batch][min_indices]) + step[
            min_indices, columns
        ].astype(np.int64).view(np.uint64)
        samples = np.where(
            scores[min_indices, columns] < min_scores, batch_samples, samples
        )
        min_scores = np.minimum(min_scores, scores[min_indices, columns])
    return mix64(samples ^ seeds[:sample_count])


def compute_band_keys(
    features: np.ndarray, weights: np.ndarray, bands: int, band_rows: int
) -> np.ndarray:
    """Return one signed key per LSH band. Keys from different bands don't collide."""
    return (
        weighted_minhash(features, weights, bands * band_rows)
        .reshape(bands, band_rows)
        .sum(1)
        .view(np.int64)
    )


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Convert each random 64-bit value to two uniform floats in the open interval (0, 1)."""
    odd_ints = (bits.view(np.uint32) >> np.uint32(8) | np.uint32(1)).view(np.int32)
    return odd_ints.astype(np.float32) * np.float32(2**-24)
