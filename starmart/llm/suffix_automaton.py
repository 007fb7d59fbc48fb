"""A generalised suffix automaton (Blumer et al., 1985) for matching windows of test items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every substring of the input sequences, using at most two states per symbol.

    Each sequence has its own window length. ``find`` reports matching substrings of that length.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)
        self._windows = self._mark_windows(sequences, window_lengths)

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self._lengths[state] + 1, 0, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` followed by ``symbol``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(length, self._links[target], dict(self._moves[target]))
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _mark_windows(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> list[tuple[tuple[int, frozenset[int]], ...]]:
        """Return ``(length, sequence ids)`` for the windows that end at each state."""
        direct_matches = defaultdict(lambda: defaultdict(set))
        for sequence_id, (sequence, length) in enumerate(
            zip(sequences, window_lengths)
        ):
            state = 0
            for end, symbol in enumerate(sequence, 1):
                state = self._moves[state][symbol]
                while self._lengths[self._links[state]] >= length:
                    state = self._links[state]
                if end >= length:
                    direct_matches[state][length].add(sequence_id)
        windows = [()] * len(self._moves)
        for state in sorted(range(1, len(windows)), key=self._lengths.__getitem__):
            matches = (
                (length, frozenset(ids))
                for length, ids in direct_matches.pop(state, {}).items()
            )
            windows[state] = windows[self._links[state]] + tuple(matches)
        return windows

    def find(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, frozenset[int]]]:
        """Yield the start and end of each window match, and the ids of the sequences containing it.

        Scans ``symbols`` in a single pass, tracking the longest match ending at each position.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        windows = self._windows
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length += 1
            for length, sequence_ids in windows[state]:
                if match_length >= length:
                    yield end - length, end, sequence_ids
