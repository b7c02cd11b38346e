"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a document is compressed
with both, and is flagged if the toxic dictionary saves at least a calibrated number of bytes (the window's gain).

Since a toxic document is mostly non-toxic text, two preprocessing steps reduce noise. Each word is encoded as a
fixed-width code, so that a dictionary matches whole words rather than coincidental substrings. Each class's training
text is also filtered to the words that are significantly more common in that class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count_if,
    octet_length,
    xxhash64,
)

from devicebook.llm.arrays import mix64, concat_ranges, iter_text_slices, hash_words
from devicebook.llm.columns import (
    deterministic_sample,
    text_or_empty,
    with_computed_columns,
)
from devicebook.sources.scratch import materialize_measured

_WINDOW_WORDS = 16
_CODE_BYTES = 16
_DICTIONARY_BYTES = 128 * 1024
_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Hyperparameter grid: the G statistic threshold for selecting a class's words, and the minimum gain in bytes for
# flagging a window.
_EVIDENCE_LEVELS = (8, 14, 22, 35)
_GAIN_LEVELS = (1, 5, 9, 13, 18, 26)
_L2_PENALTY = 0.3

Words = np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: both dictionaries, the gain threshold for a window, and the logistic regression coefficients."""

    dictionaries: tuple[bytes, bytes]
    min_gain: int
    coefficients: tuple[float, ...]

    def scores(self, texts: Sequence[Words]) -> np.ndarray:
        features = _build_features(
            *compute_window_gains(texts, self.dictionaries), self.min_gain
        )
        return _sigmoid(features @ np.array(self.coefficients))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 * 1024**2,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most `sample_rows` texts and `sample_bytes` per class.

    `labels` has `doc_id` and `toxic` (0 or 1). Other values, nulls and labels without a matching document are ignored.
    Texts are deduplicated within each class. Thresholds are calibrated on held-out texts, weighted to match the true
    class distribution. Without any labels, every text scores below 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    class_counts_expr = array(*[count_if(col("toxic") == label) for label in (0, 1)])
    valid_labels, class_counts = materialize_measured(
        valid_labels, "labelled", class_counts_expr
    )
    non_toxic, toxic = (
        deterministic_sample(
            valid_labels.filter(col("toxic") == label),
            xxhash64("doc_id"),
            sample_rows,
            class_counts[label],
        )
        for label in (0, 1)
    )
    sample = _collect_sample_texts(non_toxic.union(toxic), documents, sample_bytes)
    texts = [
        words
        for text_slice in iter_text_slices(sample["text"])
        for words in _words(text_slice)
    ]
    return _fit(texts, sample["toxic"].to_numpy(), np.array(class_counts))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the document's full text. Requires one scan and no shuffle.

    A null or empty text gets the same score as a very short text with no flagged windows.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            model.scores(_words(text_slice))
                            for text_slice in iter_text_slices(texts)
                        ),
                    ]
                )
            )

    return with_computed_columns(
        documents,
        arrow_udf(score_batches, "double")("text"),
        lambda value: {"score": value},
    )


def compute_window_gains(
    texts: Sequence[Words], dictionaries: tuple[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes the second dictionary saves over the first per window, and the window count per text."""
    word_counts = np.array([len(words) for words in texts], np.int64)
    text_ends = np.cumsum(word_counts)
    window_counts = -(-word_counts // _WINDOW_WORDS)
    starts = np.repeat(
        text_ends - word_counts, window_counts
    ) + _WINDOW_WORDS * concat_ranges(np.zeros_like(window_counts), window_counts)
    ends = np.minimum(starts + _WINDOW_WORDS, np.repeat(text_ends, window_counts))
    encoded = _encode_words(_concat_words(texts))
    windows = [
        encoded[start:end]
        for start, end in zip(
            (starts * _CODE_BYTES).tolist(), (ends * _CODE_BYTES).tolist()
        )
    ]
    non_toxic_lengths, toxic_lengths = (
        _compressed_lengths(windows, dictionary) for dictionary in dictionaries
    )
    return non_toxic_lengths - toxic_lengths, window_counts


def _collect_sample_texts(
    sampled_labels: DataFrame, documents: DataFrame, max_bytes: int
) -> pa.Table:
    """Collect the distinct texts for the sampled labels, up to `max_bytes` per class."""
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = (
        texts.filter(octet_length("text") <= max_bytes)
        .select("toxic", "text")
        .distinct()
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy(xxhash64("text"))
    )
    sample = (
        texts.select("*", cumulative_bytes.alias("used"))
        .filter(col("used") <= max_bytes)
        .toArrow()
    )
    return sample.sort_by(
        [("toxic", "ascending"), ("used", "ascending"), ("text", "ascending")]
    )


def _fit(
    texts: list[Words], labels: np.ndarray, class_counts: np.ndarray
) -> ToxicityModel:
    """Select the thresholds and coefficients by cross-validation, then train the dictionaries on all texts."""
    folds = np.arange(len(texts)) % _FOLDS
    fold_order = np.argsort(folds, kind="stable")
    weights = (class_counts / np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    weights *= len(texts) / max(class_counts.sum(), 1)

    fold_results = []
    for fold in range(_FOLDS):
        train_indices, validation_indices = np.flatnonzero(
            folds != fold
        ), np.flatnonzero(folds == fold)
        dictionary_pairs = _build_dictionaries(
            [texts[index] for index in train_indices],
            labels[train_indices],
            _EVIDENCE_LEVELS,
        )
        fold_results.append(
            [
                compute_window_gains(
                    [texts[index] for index in validation_indices], pair
                )
                for pair in dictionary_pairs
            ]
        )

    candidates = []
    for g_threshold, results in zip(_EVIDENCE_LEVELS, zip(*fold_results)):
        gains, window_counts = map(np.concatenate, zip(*results))
        for min_gain in _GAIN_LEVELS:
            loss, coefficients = _fit_logistic_regression(
                _build_features(gains, window_counts, min_gain),
                labels[fold_order],
                weights[fold_order],
            )
            candidates.append((loss, g_threshold, min_gain, coefficients))
    _, g_threshold, min_gain, coefficients = min(candidates)
    return ToxicityModel(
        _build_dictionaries(texts, labels, [g_threshold])[0], min_gain, coefficients
    )


def _build_dictionaries(
    texts: list[Words], labels: np.ndarray, g_thresholds: Sequence[float]
) -> list[tuple[bytes, bytes]]:
    """Build a (non-toxic, toxic) dictionary pair for each G statistic threshold."""
    texts_by_class = [
        [words for words, text_label in zip(texts, labels) if text_label == label]
        for label in (0, 1)
    ]
    words_by_class = [
        _concat_words([np.unique(words) for words in class_texts])
        for class_texts in texts_by_class
    ]
    vocabulary, word_ids = np.unique(_concat_words(words_by_class), return_inverse=True)
    observed = np.array(
        [
            np.bincount(ids, minlength=len(vocabulary))
            for ids in np.split(word_ids, [len(words_by_class[0])])
        ]
    )
    expected = np.outer(observed.sum(1), observed.sum(0)) / max(observed.sum(), 1)
    ratio = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratio)).sum(0)
    return [
        tuple(
            _build_dictionary(
                texts_by_class[label],
                vocabulary[(g_statistic > g_threshold) & (ratio[label] > 1)],
            )
            for label in (0, 1)
        )
        for g_threshold in g_thresholds
    ]


def _build_dictionary(texts: list[Words], vocabulary: Words) -> bytes:
    if not len(vocabulary):
        return bytes(_CODE_BYTES)
    filtered_texts = (
        words[vocabulary.take(np.searchsorted(vocabulary, words), mode="clip") == words]
        for words in texts
    )
    samples = [_encode_words(words) for words in filtered_texts if len(words)]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=2 * _CODE_BYTES, d=8, split_point=1.0
        )
        content = dictionary.as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to raw content, which is also a valid dictionary.
        content = b""
    # The trainer drops rare segments before the dictionary is full, so fill the remaining capacity with them.
    missing_codes = [
        code for code in map(_encode_words, vocabulary[:, None]) if code not in content
    ]
    return content + b"".join(
        missing_codes[: (_DICTIONARY_BYTES - len(content)) // _CODE_BYTES]
    )


def _compressed_lengths(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _build_features(
    gains: np.ndarray, window_counts: np.ndarray, min_gain: int
) -> np.ndarray:
    """Build per-text features: intercept, any-flagged indicator, log flagged count, and indicator * log window count."""
    flagged_counts = np.bincount(
        np.repeat(np.arange(len(window_counts)), window_counts)[gains >= min_gain],
        minlength=len(window_counts),
    )
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            flagged_counts > 0,
            np.log1p(flagged_counts),
            (flagged_counts > 0) * np.log1p(window_counts),
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression and return its loss and coefficients. Adds an empty text as a negative example."""
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, 0)
    weights = np.append(weights, 1.0)
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - labels)) + _L2_PENALTY * coefficients
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + _L2_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    logits = features @ coefficients
    return float(weights @ (np.logaddexp(0, logits) - labels * logits)), tuple(
        coefficients.tolist()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _words(texts: pa.LargeBinaryArray) -> list[Words]:
    hashes, offsets = hash_words(texts)
    return np.split(hashes, offsets[1:-1])


def _concat_words(texts: Sequence[Words]) -> Words:
    return np.concatenate([np.empty(0, np.uint64), *texts])


def _encode_words(words: Words) -> bytes:
    return np.column_stack([words, mix64(words)]).astype("<u8", copy=False).tobytes()
