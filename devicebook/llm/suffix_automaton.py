"""A generalised suffix automaton (Blumer et al., 1987) that accepts every word n-gram of the indexed items."""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator, Sequence

Words = Sequence[Hashable]


class SuffixAutomaton:
    """Matches windows from many items against a stream of words, in constant time per word.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A state represents the
    n-grams that share the same end positions, and there are at most two states per indexed word. State 0 is the
    empty sequence.

    Attributes:
        moves: Each state's transitions, mapping a word to the next state.
        longest: The length of each state's longest n-gram.
        link: Each state's suffix link: the state of its longest suffix that has more end positions.
        owners: The items containing each window, keyed by (length, state).
        windows: For each state, the windows that are suffixes of its longest n-gram, shortest first.
        shortest_window: For each state, the length of its shortest window.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Words]], window: int) -> None:
        self.window = window
        self.moves: list[dict[Hashable, int]] = [{}]
        self.longest, self.link = [0], [-1]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.owners: dict[tuple[int, int], list[Hashable]] = {}
        lengths_by_state: dict[int, set[int]] = {}
        for item_id, words in items:
            length = min(window, len(words))
            for state in set(self._window_states(words, length)):
                self.owners.setdefault((length, state), []).append(item_id)
                lengths_by_state.setdefault(state, set()).add(length)

        self.windows: list[tuple[tuple[int, int], ...]] = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            state_windows = tuple(
                (length, state) for length in sorted(lengths_by_state.get(state, ()))
            )
            self.windows[state] = self.windows[self.link[state]] + state_windows
        self.shortest_window = [
            windows[0][0] if windows else sys.maxsize for windows in self.windows
        ]

    def scan(self, words: Words) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield (words consumed, longest match length, matched windows) at each position where a window ends."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        shortest_window = self.shortest_window
        vocabulary = transitions[0]
        state = match_length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= shortest_window[state]:
                yield end, match_length, [
                    window
                    for window in self.windows[state]
                    if window[0] <= match_length
                ]

    def _extend(self, last: int, word: Hashable) -> int:
        """Extend the automaton from state `last` with `word` and return the resulting state."""
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, self.longest[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.longest[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.moves) - 1

    def _window_states(self, words: Words, length: int) -> Iterator[int]:
        """Yield the state of each window of `length` words in an item."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if end >= length:
                yield state
