"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a text into segments: non-entity tokens, which score 0, and entities of up to `max_tokens` tokens.
An entity is scored from its boundary, context and interior tokens, plus span-level features. There are no transition
features; segments are only constrained not to overlap. Training maximises the likelihood of the labelled segmentations.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np

from devicebook.llm.arrays import GOLDEN_GAMMA, mix64, find_indices
from devicebook.llm.personal_data.patterns import Span
from devicebook.llm.personal_data.tokens import SHAPES, Tokens

Example = tuple[str, Sequence[Span]]
Attributes = tuple[np.ndarray, np.ndarray]
# (exclusive end token, first token, entity type index, score)
Candidate = tuple[int, int, int, float]

# Word and shape feature templates are (anchor, offset) pairs. The anchor is a span's first, last or every token.
_FIRST, _LAST, _EACH = range(3)
_ROLES = (
    (_FIRST, -3),
    (_FIRST, -2),
    (_FIRST, -1),
    (_FIRST, 0),
    (_LAST, 0),
    (_LAST, 1),
    (_EACH, 0),
)
_MOST_DIGITS, _MOST_BYTES = 24, 48
_MIN_WORD_COUNT = 6
_BATCH_EXAMPLES = 48
_LEARNING_RATE, _DECAY = 0.8, 1e-4
_TOKENS_AT_ONCE = 8192


class SemiMarkovCrf:
    """Detects and classifies entities. The model is trained on construction from fully annotated texts.

    Spans that are not aligned to token boundaries or that exceed `max_tokens` can't be learned or detected.
    A predicted entity never has more tokens than the longest training example of its type, and must contain a digit
    if all examples of that type do.
    """

    def __init__(
        self,
        examples: Sequence[Example],
        max_tokens: int = 16,
        epochs: int = 3,
        seed: int = 0,
    ) -> None:
        self.kinds = sorted({kind for _, spans in examples for kind, _, _ in spans})
        if not self.kinds:
            raise ValueError("the examples have no spans to learn from")
        self._steps = np.arange(max_tokens)
        tokens, (starts, steps, kinds) = self._labelled(examples)
        max_steps = np.array(
            [steps[kinds == kind].max(initial=-1) for kind in range(len(self.kinds))]
        )
        self._too_long = self._steps[:, None] > max_steps
        words, counts = np.unique(
            tokens.words[np.diff(tokens.digits_before) == 0], return_counts=True
        )
        self._words = words[counts >= _MIN_WORD_COUNT]
        self._signatures = np.unique(
            self._span_signatures(tokens, starts)[np.arange(len(starts)), steps]
        )

        # One weight matrix with a column per entity type: a table per template and attribute, then the span tables.
        token_tables = [len(self._words) + 1, SHAPES] * len(_ROLES)
        span_tables = [
            max_tokens,
            len(self._signatures) + 1,
            _MOST_DIGITS + 1,
            _MOST_BYTES + 1,
        ]
        bases = np.cumsum([0, *token_tables, *span_tables])
        self._token_bases = bases[: len(token_tables)].reshape(-1, 2)
        self._span_bases = bases[len(token_tables) : -1]
        self._weights = np.zeros((bases[-1], len(self.kinds)), np.float32)
        self._train(random.Random(seed).sample(list(examples), len(examples)), epochs)
        has_no_digits = (
            tokens.digits_before[starts + steps + 1] == tokens.digits_before[starts]
        )
        _, _, zero_digits_row, _ = self._span_bases
        self._weights[zero_digits_row, np.setdiff1d(kinds, kinds[has_no_digits])] = (
            -np.inf
        )

    def find(
        self, texts: Sequence[bytes], entity_cost: float = 1.5
    ) -> list[list[Span]]:
        """Return the entities in the highest-scoring segmentation of each UTF-8 text.

        Entities are far rarer in a corpus than in the training data, so `entity_cost` is subtracted from each
        entity's log-odds.
        """
        tokens = Tokens(texts)
        attributes = self._attributes(tokens)
        candidates = []
        for chunk_start in range(0, len(tokens), _TOKENS_AT_ONCE):
            candidates += self._candidates(tokens, attributes, chunk_start, entity_cost)
        ends, starts, kinds = (
            np.array(find_best_segmentation(candidates), np.int64).reshape(-1, 3).T
        )
        text_ids = tokens.text_no[starts]
        bounds = (
            tokens.code_points(pos, text_ids).tolist()
            for pos in (tokens.starts[starts], tokens.ends[ends - 1])
        )
        entities: list[list[Span]] = [[] for _ in texts]
        for text_id, kind, start, end in zip(text_ids, kinds, *bounds):
            entities[text_id].append((self.kinds[kind], start, end))
        return entities

    def all_scores(self, tokens: Tokens) -> np.ndarray:
        """Return all span scores, indexed by (first token, length - 1, entity type). Invalid spans score -inf."""
        starts = np.arange(len(tokens))
        token_scores = self._token_scores(
            self._token_features(tokens, self._attributes(tokens), starts)
        )
        return self._span_scores(
            token_scores,
            starts,
            self._span_features(tokens, starts),
            tokens.room(starts),
        )

    def _candidates(
        self, tokens: Tokens, attributes: Attributes, offset: int, cost: float
    ) -> Iterator[Candidate]:
        """Return the positive-scoring spans that start in one chunk. Only these can be in the best segmentation."""
        positions = np.arange(
            offset, min(len(tokens), offset + _TOKENS_AT_ONCE + len(self._steps))
        )
        token_scores = self._token_scores(
            self._token_features(tokens, attributes, positions)
        )
        token_scores[_FIRST] -= cost
        rows = np.unique(
            np.flatnonzero(self._best_possible(token_scores)[:_TOKENS_AT_ONCE] > 0)
            // len(self.kinds)
        )
        starts = positions[rows]
        scores = self._span_scores(
            token_scores, rows, self._span_features(tokens, starts), tokens.room(starts)
        )
        i, step, kind = np.nonzero(scores > 0)
        return zip(
            *(
                column.tolist()
                for column in (
                    starts[i] + step + 1,
                    starts[i],
                    kind,
                    scores[i, step, kind],
                )
            )
        )

    def _attributes(self, tokens: Tokens) -> Attributes:
        """Return each token's vocabulary index (0 if out of vocabulary) and shape."""
        return find_indices(tokens.words, self._words) + 1, tokens.shapes

    def _token_features(
        self, tokens: Tokens, attributes: Attributes, positions: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Return (anchor, feature index per anchor position) for each feature template and attribute."""
        # Clamp lookbehind to the text's boundary token so that context never leaks from the previous text.
        text_starts = tokens.boundaries[tokens.text_no[positions]]
        features = []
        for (anchor, offset), bases in zip(_ROLES, self._token_bases):
            indices = np.maximum(positions + offset, text_starts)
            features += [
                (anchor, base + values.take(indices, mode="clip"))
                for base, values in zip(bases, attributes)
            ]
        return features

    def _span_features(self, tokens: Tokens, starts: np.ndarray) -> list[np.ndarray]:
        """Return the token count, form signature, digit count and byte length features of spans at `starts`."""
        last_tokens = np.minimum(starts[:, None] + self._steps, len(tokens) - 1)
        values = (
            np.broadcast_to(self._steps, last_tokens.shape),
            find_indices(
                self._span_signatures(tokens, starts).ravel(), self._signatures
            ).reshape(last_tokens.shape)
            + 1,
            np.minimum(
                tokens.digits_before[last_tokens + 1]
                - tokens.digits_before[starts, None],
                _MOST_DIGITS,
            ),
            np.minimum(
                tokens.ends[last_tokens] - tokens.starts[starts, None], _MOST_BYTES
            ),
        )
        return [base + value for base, value in zip(self._span_bases, values)]

    def _span_signatures(self, tokens: Tokens, starts: np.ndarray) -> np.ndarray:
        forms = tokens.forms.take(starts[:, None] + self._steps, mode="clip")
        # The signature ignores whether the span is adjacent to the preceding token.
        forms[:, 0] |= 1
        return np.cumsum(
            mix64(
                forms.astype(np.uint64) + self._steps.astype(np.uint64) * GOLDEN_GAMMA
            ),
            axis=1,
        )

    def _token_scores(self, features: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Return each token's contribution to a span score, indexed by (anchor, token, entity type)."""
        scores = np.zeros((3, len(features[0][1]), len(self.kinds)), np.float32)
        for anchor, feature in features:
            scores[anchor] += self._weights.take(feature, axis=0)
        return scores

    def _span_scores(
        self,
        token_scores: np.ndarray,
        rows: np.ndarray,
        features: list[np.ndarray],
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Score the spans that start at the given rows of `token_scores` and have at most `max_lengths` tokens."""
        last, each = (
            token_scores[i].take(rows[:, None] + self._steps, 0, mode="clip")
            for i in (_LAST, _EACH)
        )
        scores = token_scores[_FIRST, rows, None] + last + each.cumsum(1)
        for feature in features:
            scores += self._weights.take(feature, axis=0)
        scores[self._steps >= max_lengths[:, None]] = scores[:, self._too_long] = (
            -np.inf
        )
        return scores

    def _best_possible(self, token_scores: np.ndarray) -> np.ndarray:
        """Return a score upper bound per first token and entity type, maximising each span-level feature."""
        length_weights, *other_tables = np.split(self._weights, self._span_bases)[1:]
        length_weights = np.where(self._too_long, np.float32(-np.inf), length_weights)
        best = token_scores[_EACH] + token_scores[_LAST] + length_weights[-1]
        for length_weight in length_weights[-2::-1]:
            scores = token_scores[_LAST] + length_weight
            np.maximum(scores[:-1], best[1:], out=scores[:-1])
            best = np.add(scores, token_scores[_EACH], out=scores)
        return token_scores[_FIRST] + best + sum(table.max(0) for table in other_tables)

    def _labelled(
        self, examples: Sequence[Example]
    ) -> tuple[Tokens, tuple[np.ndarray, ...]]:
        """Return the tokenized examples and their labelled spans as indices into `all_scores`."""
        tokens = Tokens([text.encode() for text, _ in examples])
        indices = np.setdiff1d(np.arange(len(tokens)), tokens.boundaries)
        text_ids = tokens.text_no[indices]
        by_start, by_end = (
            dict(
                zip(
                    zip(
                        text_ids.tolist(),
                        tokens.code_points(offsets[indices], text_ids).tolist(),
                    ),
                    indices.tolist(),
                )
            )
            for offsets in (tokens.starts, tokens.ends)
        )
        spans = [
            (
                by_start[text_id, start],
                by_end[text_id, end] - by_start[text_id, start],
                self.kinds.index(kind),
            )
            for text_id, (_, text_spans) in enumerate(examples)
            for kind, start, end in text_spans
            if (text_id, start) in by_start and (text_id, end) in by_end
        ]
        spans = [span for span in spans if 0 <= span[1] < len(self._steps)]
        return tokens, tuple(np.array(spans, np.int64).reshape(-1, 3).T)

    def _train(self, examples: list[Example], epochs: int) -> None:
        """Fit the weights with mini-batch AdaGrad."""
        starts = range(0, len(examples), _BATCH_EXAMPLES)
        batches = [
            self._labelled(examples[start : start + _BATCH_EXAMPLES])
            for start in starts
        ]
        # Start with a low entity prior. Otherwise large initial gradients would make all later steps tiny.
        self._weights[self._span_bases[0] + self._steps] = -8
        squared_gradient_sum = np.full(self._weights.shape, 0.1)
        for tokens, gold_spans in batches * epochs:
            gradient = self._gradient(tokens, gold_spans) + _DECAY * self._weights
            squared_gradient_sum += gradient**2
            self._weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)

    def _gradient(
        self, tokens: Tokens, gold_spans: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Return the negative log-likelihood gradient: expected minus observed feature counts."""
        starts = np.arange(len(tokens))
        token_features = self._token_features(tokens, self._attributes(tokens), starts)
        span_features = self._span_features(tokens, starts)
        scores = self._span_scores(
            self._token_scores(token_features),
            starts,
            span_features,
            tokens.room(starts),
        )
        residuals = compute_span_marginals(scores, tokens.boundaries)
        residuals[gold_spans] -= 1

        start, step, kind = np.nonzero(np.abs(residuals) > 1e-6)
        span_residuals = residuals[start, step, kind]
        gradient = np.zeros(self._weights.shape)
        by_anchor = np.zeros((3, len(tokens), len(self.kinds)))
        np.add.at(by_anchor[_FIRST], (start, kind), span_residuals)
        np.add.at(by_anchor[_LAST], (start + step, kind), span_residuals)
        by_anchor[_EACH] = (by_anchor[_FIRST] - by_anchor[_LAST]).cumsum(0) + by_anchor[
            _LAST
        ]
        for anchor, feature in token_features:
            np.add.at(gradient, feature, by_anchor[anchor])
        for feature in span_features:
            np.add.at(gradient, (feature[start, step], kind), span_residuals)
        return gradient


def find_best_segmentation(candidates: list[Candidate]) -> list[tuple[int, int, int]]:
    """Return the non-overlapping candidates with the highest total score, as (end, start, kind) tuples.

    This is the semi-Markov Viterbi recursion, evaluated only where a candidate ends.
    """
    candidates = sorted(candidates)
    ends = [end for end, *_ in candidates]
    best_scores = [0.0]
    predecessors = [bisect_right(ends, start) for _, start, *_ in candidates]
    for predecessor, (*_, score) in zip(predecessors, candidates):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))
    selected, count = [], len(candidates)
    while count:
        if best_scores[count] == best_scores[count - 1]:
            count -= 1
        else:
            selected.append(candidates[count - 1][:3])
            count = predecessors[count - 1]
    return selected[::-1]


def compute_span_marginals(scores: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Compute each span's marginal probability with the forward-backward algorithm, vectorised across texts."""
    n_tokens, max_length, _ = scores.shape
    steps = np.arange(max_length)
    weights = np.exp(scores, dtype=float)
    potentials = weights.sum(2)
    potentials[:, 0] += 1
    potentials[boundaries] = 0
    with np.errstate(divide="ignore"):
        potentials = np.log(potentials)

    forward = np.zeros(n_tokens)
    backward = np.zeros(n_tokens + max_length)
    text_lengths = np.diff(boundaries) - 1
    for i in range(text_lengths.max(initial=0)):
        ends = boundaries[:-1][text_lengths > i] + i + 2
        starts = boundaries[1:][text_lengths > i] - i - 1
        span_starts = np.maximum(ends[:, None] - 1 - steps, 0)
        forward[ends] = np.logaddexp.reduce(
            forward[span_starts] + potentials[span_starts, steps], axis=1
        )
        backward[starts] = np.logaddexp.reduce(
            potentials[starts] + backward[starts[:, None] + 1 + steps], axis=1
        )

    log_normalizers = np.append(np.repeat(forward[boundaries[1:]], text_lengths + 1), 0)
    outside_scores = (forward - log_normalizers)[:, None] + backward[
        np.arange(n_tokens)[:, None] + 1 + steps
    ]
    return (
        weights
        * np.exp(np.where(np.isfinite(potentials), outside_scores, -np.inf))[:, :, None]
    )
