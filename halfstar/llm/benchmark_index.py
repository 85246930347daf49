"""N-gram matching against benchmark items using a generalized suffix automaton.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
`window` consecutive words of an item, or the entire item if it is shorter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from halfstar.llm.automaton import SuffixAutomaton, build_automaton
from halfstar.llm.batches import indexable

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# Half-open range of word indexes: [start, stop).
Span = Sequence[int]


class BenchmarkIndex(NamedTuple):
    """Suffix automaton fields plus an inverted index from n-grams to benchmark items.

    Each n-gram is identified by its n-gram state, the state reached by exactly its words. `nearest_holders` maps
    each state to the first n-gram state on its suffix link chain (itself included), or to the root if there is none.
    `holders` and `owners` are parallel arrays of (n-gram state, index into `item_ids`) pairs, sorted by state.
    `narrowest` is the minimum n-gram length in words.
    """

    automaton: tuple
    window: int
    narrowest: int
    nearest_holders: np.ndarray
    holders: np.ndarray
    owners: np.ndarray
    item_ids: list[str]

    @classmethod
    def build(
        cls, item_ids: list[str], texts: Sequence[bytes], window: int
    ) -> BenchmarkIndex:
        """Build an index over the given benchmark items."""
        automaton, prefix_states = build_automaton(map(words_of, texts))
        lengths = automaton.lengths
        links = automaton.links
        sizes = np.array([len(words_of(text)) for text in texts], np.int32)
        item_idx = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        is_ngram_end = lengths[prefix_states] >= np.minimum(sizes, window)[item_idx]
        prefix_states = prefix_states[is_ngram_end]
        item_idx = item_idx[is_ngram_end]

        is_ngram_state = (lengths >= window) & (lengths[links] < window)
        is_ngram_state[prefix_states[lengths[prefix_states] < window]] = True
        nearest = np.where(is_ngram_state, np.arange(len(links), dtype=np.int32), links)
        while not np.array_equal(next_nearest := nearest[nearest], nearest):
            nearest = next_nearest
        pairs = np.sort(nearest[prefix_states].astype(np.int64) << 32 | item_idx)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        states = (pairs >> 32).astype(np.int32)
        item_idx = pairs.astype(np.int32)
        return cls(
            tuple(automaton),
            window,
            sizes[sizes > 0].min(initial=window),
            nearest,
            states,
            item_idx,
            item_ids,
        )


class MatchResult(NamedTuple):
    """Merged spans of all matched n-grams, their states, and the length of the longest match ending in one."""

    spans: list[Span]
    holders: set[int]
    longest: int


class Matcher:
    """Matches words against a `BenchmarkIndex`. Create one instance per task."""

    def __init__(self, index: BenchmarkIndex) -> None:
        automaton = SuffixAutomaton(*index.automaton)
        self._index = index
        self._scan = automaton.scanner()
        self._lengths = indexable(automaton.lengths)
        self._links = indexable(automaton.links)
        self._nearest = indexable(index.nearest_holders)

    def match(self, words: Sequence[bytes]) -> MatchResult:
        """Scan the words with the automaton and collect every benchmark n-gram they contain."""
        states, lengths = self._scan(words)
        spans, ngram_states, longest = [], set(), 0
        if max(lengths, default=0) >= self._index.narrowest:
            for stop, (state, length) in enumerate(
                zip(map(self._nearest.__getitem__, states), lengths), start=1
            ):
                while state:
                    if (
                        ngram_length := min(self._lengths[state], self._index.window)
                    ) <= length:
                        spans.append((stop - ngram_length, stop))
                        ngram_states.add(state)
                        longest = max(longest, length)
                    state = self._nearest[self._links[state]]
        return MatchResult(merged(spans), ngram_states, longest)

    def items_of(self, ngram_states: set[int]) -> list[str]:
        """Return the sorted, distinct ids of the items that contain any of the given n-grams."""
        index = self._index
        keys = np.array(list(ngram_states), np.int32)
        ranges = zip(
            index.holders.searchsorted(keys), index.holders.searchsorted(keys, "right")
        )
        return sorted(
            {
                index.item_ids[item_idx]
                for start, stop in ranges
                for item_idx in index.owners[start:stop]
            }
        )

    def all_cuts(self, words: Sequence[bytes], spans: list[Span]) -> list[Span]:
        """Return all spans to remove: `spans` plus any matches created by removal, repeated until none remain.

        A new match must cross a new removal boundary, so only the words around those boundaries are rescanned.
        """
        removed_spans: list[Span] = []
        prev_pos: dict[int, int] = {}
        next_pos: dict[int, int] = {}

        def get_context(pos: int, skip_links: dict[int, int], step: int) -> list[int]:
            positions = []
            while 0 <= pos < len(words) and len(positions) < self._index.window - 1:
                positions.append(pos)
                pos = skip_links.get(pos, pos + step)
            return positions

        while spans:
            removed_spans += spans
            boundaries, new_spans = set(), []
            for start, stop in spans:
                left = prev_pos.get(start, start - 1)
                right = next_pos.get(stop - 1, stop)
                next_pos[left], prev_pos[right] = right, left
                boundaries.add(left)
            for left in boundaries:
                context = get_context(left, prev_pos, -1)[::-1] + get_context(
                    next_pos[left], next_pos, 1
                )
                new_spans += [
                    (context[a], context[b - 1] + 1)
                    for a, b in self.match([words[i] for i in context]).spans
                ]
            spans = merged(new_spans)
        return merged(removed_spans)


def words_of(text: bytes) -> list[bytes]:
    """Tokenize a text into normalized words."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def merged(spans: Iterable[Span]) -> list[Span]:
    """Sort the spans and merge those that are adjacent or overlapping."""
    result: list[list[int]] = []
    for start, stop in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1][1] = max(result[-1][1], stop)
        else:
            result.append([start, stop])
    return result


def remove_spans(text: bytes, spans: Iterable[Span]) -> str:
    """Remove each span from the text, from its first word through its last. Spans must be sorted and merged."""
    word_offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(_WORD_TRANSLATION_TABLE))
    ]
    segments, position = [], 0
    for start, stop in spans:
        segments.append(text[position : word_offsets[start][0]])
        position = word_offsets[stop - 1][1]
    return b"".join([*segments, text[position:]]).decode()
