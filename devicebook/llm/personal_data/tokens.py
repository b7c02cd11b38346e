"""Tokenize texts into one sequence of alphanumeric runs and single punctuation characters, including newlines."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from devicebook.llm.arrays import sizes_to_offsets, hash_spans

# Sentinel token placed before and after each text. This byte never occurs in valid UTF-8.
_BOUNDARY = b"\xff"
_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
# Length bucket boundaries for the shape of an alphanumeric token.
_LENGTH_BUCKETS = np.array([2, 3, 4, 5, 6, 9, 12, 15, 17, 20, 21, 32])
_MARK_SHAPES = 256
SHAPES = 2 * (_MARK_SHAPES + 16 * (len(_LENGTH_BUCKETS) + 1))


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if character in ascii_lowercase or 127 < byte < _BOUNDARY[0]:
        return _LOWER
    if character in ascii_uppercase:
        return _UPPER
    if character in digits:
        return _DIGIT
    return 0 if character in " \t\r" else _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Tokens:
    """A batch of tokenized texts, stored as parallel arrays with one entry per token.

    Attributes:
        starts, ends: The token's byte offsets in the concatenated texts.
        words: The hash of the lowercased token.
        forms: The token's punctuation character or its mix of cases and digits, plus whether it is adjacent to
            the previous token.
        shapes: The token's form and length bucket, encoded as an integer below `SHAPES`.
        digits_before: The number of digits in all earlier tokens.
        text_no: The index of the token's text. A boundary token belongs to the text that follows it.
        boundaries: The positions of the boundary tokens, one more than there are texts.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = _BOUNDARY.join([b"", *texts, b""])
        data = np.frombuffer(joined, np.uint8)
        classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        is_punct = classes == _MARK
        in_run = np.concatenate(([False], (classes != 0) & ~is_punct, [False]))
        self.starts = np.flatnonzero(is_punct | in_run[1:-1] & ~in_run[:-2])
        self.ends = np.flatnonzero(is_punct | in_run[1:-1] & ~in_run[2:]) + 1
        self.words = hash_spans(joined.lower(), self.starts, self.ends)

        first_byte = data[self.starts].astype(np.int64)
        first_class = classes[self.starts]
        flags = np.bitwise_or.reduceat(classes, self.starts).astype(np.int64) + 8 * (
            first_class == _UPPER
        )
        is_alnum = first_class != _MARK
        self.forms = 2 * np.where(is_alnum, _MARK_SHAPES + flags, first_byte) + (
            self.starts == np.roll(self.ends, 1)
        )
        bucket_by_length = np.searchsorted(
            _LENGTH_BUCKETS, np.arange(_LENGTH_BUCKETS[-1] + 1), "right"
        )
        self.shapes = self.forms + 32 * is_alnum * bucket_by_length.take(
            self.ends - self.starts, mode="clip"
        )

        digit_token_indices = np.searchsorted(
            self.ends, np.flatnonzero(classes == _DIGIT), "right"
        )
        self.digits_before = sizes_to_offsets(
            np.bincount(digit_token_indices, minlength=len(self))
        )
        is_boundary = first_byte == _BOUNDARY[0]
        self.boundaries = np.flatnonzero(is_boundary)
        self.text_no = np.cumsum(is_boundary) - 1
        self._continuations = np.flatnonzero(data & 0xC0 == 0x80)

    def __len__(self) -> int:
        return len(self.starts)

    def room(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of tokens from each position to the end of its text, or 0 at a boundary."""
        return self.boundaries[np.searchsorted(self.boundaries, positions)] - positions

    def code_points(self, offsets: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the concatenated texts to code point offsets within each text."""
        byte_offsets = np.array([offsets, self.ends[self.boundaries[text_ids]]])
        char_offsets = byte_offsets - np.searchsorted(self._continuations, byte_offsets)
        return char_offsets[0] - char_offsets[1]
