"""Suffix automaton used for text matching in language identification and decontamination.

It is stored in flat integer arrays, including during construction: about 35 bytes per symbol, or twice that
while building.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.batches import indexable

ROOT = 0
_NONE = -1

Scanner = Callable[[Iterable[Hashable]], tuple[list[int], list[int]]]


class SuffixAutomaton(NamedTuple):
    """Generalized suffix automaton that accepts every substring of its sequences, with at most two states per symbol.

    A state represents the substrings that share the same end positions. `lengths` holds the length of each state's
    longest substring, and `links` holds its suffix link. A state's transitions start at its offset in `first_moves`
    and are sorted by `labels`, the integer symbol codes defined in `codes`.
    """

    codes: dict[Hashable, int]
    lengths: np.ndarray
    links: np.ndarray
    first_moves: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    def scanner(self) -> Scanner:
        """Return a function that computes the state and length of the longest match ending at each input position."""
        codes, (lengths, links, offsets, labels, targets) = self.codes, map(
            indexable, self[1:]
        )

        def scan(symbols: Iterable[Hashable]) -> tuple[list[int], list[int]]:
            states, match_lengths = [], []
            state = length = 0
            for code in map(codes.get, symbols):
                if code is None:
                    state = length = 0
                else:
                    while state:
                        end = offsets[state + 1]
                        transition = bisect_left(labels, code, offsets[state], end)
                        if transition < end and labels[transition] == code:
                            break
                        state = links[state]
                        length = lengths[state]
                    # The root has a transition for every code, so it can be indexed directly.
                    state = targets[transition if state else code]
                    length = length + 1
                states.append(state)
                match_lengths.append(length)
            return states, match_lengths

        return scan


def build_automaton(
    sequences: Iterable[Iterable[Hashable]],
) -> tuple[SuffixAutomaton, np.ndarray]:
    """Build the automaton and return it with the state of every prefix of every sequence, in input order."""
    codes: dict[Hashable, int] = {}
    encoded = array("i")
    offsets = [0]
    prefix_states = array("i")
    for sequence in sequences:
        encoded.extend(codes.setdefault(symbol, len(codes)) for symbol in sequence)
        offsets.append(len(encoded))
    builder = _AutomatonBuilder(len(encoded))
    for start, stop in pairwise(offsets):
        state = ROOT
        for code in encoded[start:stop]:
            prefix_states.append(state := builder.extend(state, code))
    return SuffixAutomaton(codes, *builder.finish()), np.array(prefix_states, np.int32)


class _AutomatonBuilder:
    """Online suffix automaton construction, following Blumer et al. (1985).

    Transitions are numbered from 1 and looked up in an open-addressing hash table. Each state's transitions also
    form a linked list, so they can be copied when the state is cloned.
    """

    def __init__(self, n_symbols: int) -> None:
        self._lengths = array("i", [0])
        self._links = array("i", [_NONE])
        self._last_moves = array("i", [0])
        self._sources, self._labels, self._targets, self._earlier = (
            array("i", [0]) for _ in range(4)
        )
        # There are at most three transitions per symbol.
        self._table = array("i", [0]) * (4 * n_symbols + 1)

    def extend(self, last: int, code: int) -> int:
        """Extend the longest substring of state `last` by one symbol and return the resulting state."""
        table, slot = self._table, self._slot(last, code)
        if table[slot]:
            return self._split_off(last, code, table[slot])
        state = self._add_state(self._lengths[last] + 1, ROOT)
        while not table[slot]:
            self._add_move(slot, last, code, state)
            if (last := self._links[last]) == _NONE:
                return state
            slot = self._slot(last, code)
        self._links[state] = self._split_off(last, code, table[slot])
        return state

    def finish(self) -> list[np.ndarray]:
        """Return the automaton's arrays. The builder cannot be extended afterwards."""
        del self._table, self._earlier, self._last_moves
        self._links[ROOT] = ROOT
        sources, labels, targets = (
            np.asarray(column)[1:]
            for column in (self._sources, self._labels, self._targets)
        )
        offsets = np.cumsum(
            np.bincount(sources + 1, minlength=len(self._links) + 1), dtype=np.int32
        )
        order = np.lexsort([labels, sources])
        return [
            np.asarray(self._lengths),
            np.asarray(self._links),
            offsets,
            labels[order],
            targets[order],
        ]

    def _split_off(self, source: int, code: int, transition: int) -> int:
        """Return the state whose longest substring is that of `source` plus `code`, cloning the target if needed."""
        target = self._targets[transition]
        if self._lengths[target] == self._lengths[source] + 1:
            return target
        clone = self._add_state(self._lengths[source] + 1, self._links[target])
        self._links[target], cursor = clone, self._last_moves[target]
        while cursor:
            self._add_move(
                self._slot(clone, self._labels[cursor]),
                clone,
                self._labels[cursor],
                self._targets[cursor],
            )
            cursor = self._earlier[cursor]
        while (
            source != _NONE
            and self._targets[transition := self._table[self._slot(source, code)]]
            == target
        ):
            self._targets[transition], source = clone, self._links[source]
        return clone

    def _slot(self, state: int, code: int) -> int:
        """Return the hash table slot of a transition, or the empty slot where it would be inserted.

        Linear probing runs backward so that negative indexes handle the wraparound.
        """
        slot = hash((state, code)) % len(self._table)
        while (entry := self._table[slot]) and (
            self._sources[entry] != state or self._labels[entry] != code
        ):
            slot -= 1
        return slot

    def _add_move(self, slot: int, state: int, code: int, target: int) -> None:
        self._earlier.append(self._last_moves[state])
        self._table[slot] = self._last_moves[state] = len(self._sources)
        self._sources.append(state)
        self._labels.append(code)
        self._targets.append(target)

    def _add_state(self, length: int, link: int) -> int:
        self._lengths.append(length)
        self._links.append(link)
        self._last_moves.append(0)
        return len(self._links) - 1
