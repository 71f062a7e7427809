"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from collections.abc import Iterable

import numpy as np

_ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """An immutable, array-backed suffix automaton over sequences of symbols in [0, `alphabet`)."""

    def __init__(self, sequences: Iterable[Iterable[int]], alphabet: int) -> None:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = _ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
        transitions = sorted(
            (state * alphabet + symbol, target)
            for state, targets in enumerate(builder.moves)
            for symbol, target in targets.items()
        )
        self._alphabet = alphabet
        self._keys, self._targets = np.array(
            [*transitions, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        self._links = np.array(builder.links)
        self._lengths = np.array(builder.lengths)
        # The trailing sentinel maps the symbol -1 to the root.
        self._from_root = np.append(
            self._move(np.full(alphabet, _ROOT), np.arange(alphabet)), _ROOT
        ).clip(_ROOT)

    def match(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position of the input texts.

        The symbol -1 matches nothing. When two adjacent symbols never occur as a bigram in the indexed sequences, the
        state does not depend on earlier input. The segments between these positions are matched in lockstep, one
        symbol per step.
        """
        states = self._from_root[symbols]
        lengths = (states != _ROOT).astype(np.int64)
        bigram_ends = np.flatnonzero(lengths[:-1] & lengths[1:]) + 1
        continues = np.zeros(len(symbols) + 1, bool)
        continues[bigram_ends] = (
            self._move(states[bigram_ends - 1], symbols[bigram_ends]) != _NONE
        )
        continues[offsets] = False
        positions = np.flatnonzero(continues[1:] & ~continues[:-1]) + 1
        while len(positions):
            pending = positions
            state = states[positions - 1]
            length = lengths[positions - 1]
            while len(pending):
                states[pending], lengths[pending] = (
                    self._move(state, symbols[pending]),
                    length + 1,
                )
                no_transition = states[pending] == _NONE
                pending = pending[no_transition]
                state = self._links[state[no_transition]]
                length = self._lengths[state]
            positions = positions[continues[positions + 1]] + 1
        return states, lengths

    def suffix_states(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state for the last `length` symbols of each match. Matches must be at least that long."""
        states, pending = states.copy(), np.arange(len(states))
        while len(
            pending := pending[self._lengths[self._links[states[pending]]] >= length]
        ):
            states[pending] = self._links[states[pending]]
        return states

    def _move(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states * self._alphabet + symbols
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._targets[indices], _NONE)


class _AutomatonBuilder:
    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [_NONE], [0]

    def extend(self, state: int, symbol: int) -> int:
        """Append `symbol` to the longest string of `state`, add the result's suffixes and return its state."""
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add({}, _ROOT, self.lengths[state] + 1)
        while state != _NONE and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor of `state` on `symbol`, cloning it if it also represents longer strings."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
