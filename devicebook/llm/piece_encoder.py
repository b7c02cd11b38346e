"""Cached tokenization that avoids repeating the BPE merges for every occurrence of a word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from devicebook.llm.arrays import binary_array, bytes_and_offsets

_ID_TYPE = np.dtype("<i4")
_CACHE_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 256
_PLAIN_WORD = r"^ ?[\pL\pN][\pL\pN\pP\pS]*$"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class PieceEncoder:
    """Produces the same ids as the wrapped tokenizer, using a size-bounded cache of encoded text pieces.

    A standard byte-level tokenizer pre-tokenizes text into words and punctuation runs before merging bytes, so
    splitting at a guaranteed pre-token boundary doesn't change the ids. For any other tokenizer, each text is
    treated as a single piece.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not getattr(tokenizer.model, "dropout", None)
            and not any(
                token.lstrip or token.rstrip or re.search(r"^\w|[\s.,]", token.content)
                for token in added
            )
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *range(33),
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added),
            ]
        ] = False

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = bytes_and_offsets(texts)
        split_offsets = self._cuts(data, text_offsets)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        ids, piece_offsets = bytes_and_offsets(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(_ID_TYPE),
            piece_offsets[np.searchsorted(split_offsets, text_offsets)]
            // _ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which the data can safely be split.

        Besides text boundaries, these fall before a word's leading space, around a newline that precedes a word,
        and between a letter and a period or comma.
        """
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._may_cut:
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            spaces = spaces[self._starts_word[data[spaces + 1]] & ~is_split[spaces + 1]]
            before_punct = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_split[spaces] = is_split[spaces[data[spaces] == ord("\n")] + 1] = True
            is_split[before_punct[_IS_LETTER[data[before_punct]]] + 1] = True
        return np.flatnonzero(is_split)

    def _packed_ids(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return each distinct piece's token ids packed as bytes, encoding only the cache misses."""
        piece_indices = pc.index_in(self._known_pieces, pieces)
        hits = piece_indices.drop_null().to_numpy()
        is_miss = np.ones(len(pieces), bool)
        is_miss[hits] = False
        misses = np.flatnonzero(is_miss)
        is_word = pc.match_substring_regex(
            pieces.take(misses).view(pa.large_string()), _PLAIN_WORD
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._may_cut
        words, others = misses[is_word], misses[~is_word]

        other_ids = pa.array(
            [self._ids(piece).tobytes() for piece in pieces.take(others).to_pylist()],
            pieces.type,
        )
        new_ids = [self._word_ids(pieces.take(words)), other_ids]
        ids = pa.concat_arrays(
            [self._known_ids.filter(piece_indices.is_valid()), *new_ids]
        )
        if self._known_pieces.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_pieces = pa.concat_arrays(
                [self._known_pieces, pieces.take(words), pieces.take(others)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hits, words, others])))

    def _word_ids(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode plain words in newline-delimited batches, since per-call overhead exceeds the cost of one word."""
        if not len(words):
            return words
        data, offsets = bytes_and_offsets(words)
        lines = np.insert(data, offsets[1:], ord("\n"))
        batches = np.split(
            lines,
            (offsets + np.arange(len(offsets)))[_WORDS_PER_CALL:-1:_WORDS_PER_CALL],
        )
        ids = np.concatenate([self._ids(batch.tobytes()) for batch in batches])
        newlines = np.flatnonzero(ids == ids[-1])
        return binary_array(
            np.delete(ids, newlines),
            np.append(0, newlines - np.arange(len(newlines))) * ids.itemsize,
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            _ID_TYPE,
        )
