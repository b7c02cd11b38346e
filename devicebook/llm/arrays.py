"""Vectorized NumPy helpers for Arrow text, so tasks can process words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# For `bytes.translate`: lowercases A to Z and replaces non-alphanumeric ASCII with a space.
NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()

_SLICE_BYTES = 512 * 1024
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts as UTF-8 in slices of about `slice_bytes`. Nulls become empty, and a text is never split."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        sizes = pc.binary_length(chunk).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, slice_bytes):
            yield chunk[start:end].cast(pa.large_binary()).fill_null(b"")


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return consecutive [start, end) index ranges whose sizes each sum to about `target_size`."""
    starts = np.flatnonzero(
        is_first(sizes_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def bytes_and_offsets(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: the start of each value, then the end of the last."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array without copying the data. Inverse of `bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and their offsets. Inverse of `list_array`."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps uint64 values one-to-one to pseudorandom values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of the data, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    n_tail_blocks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_tail_blocks)
    block_idx = concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_blocks = (
        blocks[starts[span_idx] + 8 * block_idx]
        & _BYTE_MASKS[np.minimum(sizes[span_idx] - 8 * block_idx, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(n_tail_blocks)[:-1],
    )
    return hashes


def hash_words(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts with `NORMALIZATION_TABLE` and return all word hashes and each text's offset into them."""
    normalized = b" ".join([b"", *texts.to_pylist(), b""]).translate(
        NORMALIZATION_TABLE
    )
    in_word = np.frombuffer(normalized, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return hash_spans(normalized, starts, ends), np.searchsorted(starts, text_starts)
