"""Similarity and task sizing settings for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Near-duplicate detection settings. The last two limit per-task memory and don't affect similarity.

    Attributes:
        shingle_words: Words per shingle. A shorter text forms a single shingle.
        threshold: The minimum weighted Jaccard similarity for linking two texts.
        idf_smoothing: A shingle in `n` of `N` distinct texts has IDF `1 + ln((N + s) / (n + s))`. This keeps text
            shared by a cluster of up to about `s` near duplicates from being downweighted as boilerplate.
        bands, band_rows: Texts are compared if all samples in an LSH band match. With 32 bands of 4 rows, the false
            negative rate at similarity 0.8 is 1 in 20 million.
        block_bytes: Approximate bytes of text that a task shingles at a time.
        chunk_shingles: Approximate number of shingles verified together, before adding candidates from other chunks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 1000.0
    bands: int = 32
    band_rows: int = 4
    block_bytes: int = 4 * 1024**2
    chunk_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.idf_smoothing < 0:
            raise ValueError(
                "threshold must be above 0 and at most 1, and idf_smoothing can't be negative"
            )
        if (
            min(
                self.shingle_words,
                self.bands,
                self.band_rows,
                self.block_bytes,
                self.chunk_shingles,
            )
            < 1
        ):
            raise ValueError("counts and sizes must be positive")

    @property
    def cutoff(self) -> float:
        """The threshold minus a floating-point tolerance, so that pairs exactly at the threshold are linked."""
        return self.threshold - 1e-6
