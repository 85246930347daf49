"""Detection of runs (maximal repetitions) using Lyndon arrays and longest common extension (LCE) queries.

A Lyndon word is smaller than all its rotations. Every run has a root that is the longest Lyndon word starting at
its position, under either the symbol order or its reverse (Bannai et al., 2017). This leaves only two candidates
per position, and a candidate is a run if its period extends far enough to the left and right.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import MutableSequence

import numpy as np

from halfstar.llm.batches import indexable


def lyndon_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and group id of the longest Lyndon word starting at each position.

    This is the first phase of Baier's suffix sorting algorithm (CPM 2016). Positions are grouped by their context,
    initially one symbol, and a group's id is its first slot in sorted order. Groups are processed in descending
    order, appending each member's context to the preceding one, its parent. Parents with the same extended context
    are split off into a new group in the old group's highest slots. By the time a group is processed, its context
    is a longest Lyndon word, so two positions share a final group if and only if their words are equal.
    """
    n = len(symbols)
    groups, last_slots, singleton_members, group_members = _build_initial_groups(
        symbols
    )
    # Position n is a sentinel with its own group, representing out-of-bounds positions at both ends.
    ends = indexable(np.arange(1, n + 2))
    parents = indexable(np.arange(-1, n))
    for group in reversed(range(n)):
        if (member := singleton_members[group]) >= 0:
            parent = parents[member]
            ends[parent] = end = ends[member]
            parents[end] = parent
            old_group = groups[parent]
            if (new_group := last_slots[old_group]) != old_group:
                groups[parent], singleton_members[new_group], last_slots[old_group] = (
                    new_group,
                    parent,
                    new_group - 1,
                )
        elif group in group_members:
            parents_by_context = defaultdict(list)
            for member in group_members.pop(group):
                if groups[member] == group:
                    parent = parents[member]
                    ends[parent] = end = ends[member]
                    parents[end] = parent
                    old_group = groups[parent]
                    if last_slots[old_group] != old_group and groups[end] != group:
                        parents_by_context[end - parent, old_group].append(parent)
            for (_, old_group), moved_parents in sorted(
                parents_by_context.items(), reverse=True
            ):
                if (
                    new_group := last_slots[old_group] - len(moved_parents) + 1
                ) != old_group:
                    last_slots[new_group], last_slots[old_group] = (
                        last_slots[old_group],
                        new_group - 1,
                    )
                    for parent in moved_parents:
                        groups[parent] = new_group
                    if len(moved_parents) > 1:
                        group_members[new_group] = moved_parents
                    else:
                        singleton_members[new_group] = parent
    return np.array(ends[:n], np.int64) - np.arange(n), np.array(groups[:n], np.int64)


def _build_initial_groups(
    symbols: np.ndarray,
) -> tuple[MutableSequence[int], MutableSequence[int], MutableSequence[int], dict]:
    """Group positions by symbol.

    Return each position's group, each group's last slot, the member of each singleton group (-1 for other groups),
    and the members of each larger group in text order.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first_slots = np.flatnonzero(np.diff(symbols[order], prepend=np.inf))
    sizes = np.diff(first_slots, append=n)
    groups, last_slots, singleton_members = (
        np.full(n + 1, n),
        np.arange(n + 1),
        np.full(n, -1),
    )
    groups[order] = np.repeat(first_slots, sizes)
    last_slots[first_slots] += sizes - 1
    singleton_members[first_slots[sizes == 1]] = order[first_slots[sizes == 1]]
    members, last_slots = indexable(order), indexable(last_slots)
    group_members = {
        first: members[first : last_slots[first] + 1]
        for first in first_slots[sizes > 1].tolist()
    }
    return indexable(groups), last_slots, indexable(singleton_members), group_members


class LongestCommonExtension:
    """Exact LCE queries in logarithmic time, using prefix doubling (Karp, Miller and Rosenberg, 1972).

    Level k assigns an id to the 2^k symbols starting at each position, such that only equal substrings share an id.
    Symbols must be integers from 0 up to the sequence length.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols) + 1
        ids = np.append(symbols, size).astype(np.int32)
        repeated_positions = np.arange(len(symbols))
        self._levels: list[tuple[int, np.ndarray]] = []
        while len(repeated_positions):
            width = 1 << len(self._levels)
            self._levels.insert(0, (width, ids))
            id_pairs = (
                ids[repeated_positions].astype(np.int64) << 32
                | ids[repeated_positions + width]
            )
            _, ranks, counts = np.unique(
                id_pairs, return_inverse=True, return_counts=True
            )
            ids = np.arange(size, dtype=np.int32)
            ids[repeated_positions] = size + ranks
            repeated_positions = repeated_positions[counts[ranks] > 1]

    def forward(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common prefix starting at each pair of positions, where `first < second`."""
        lengths = np.zeros_like(first)
        for width, ids in self._levels:
            lengths += width * (ids[first + lengths] == ids[second + lengths])
        return lengths

    def backward(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the common suffix ending just before each pair of positions, where `first < second`."""
        lengths = np.zeros_like(first)
        for width, ids in self._levels:
            lookback = np.minimum(lengths + width, first)
            lengths += width * (
                (lookback == lengths + width)
                & (ids[first - lookback] == ids[second - lookback])
            )
        return lengths


def find_maximal_runs(symbols: np.ndarray, min_length: int = 2) -> np.ndarray:
    """Return all runs of at least `min_length` symbols as sorted (start, period, length) rows.

    A run is at least twice as long as its smallest period and cannot be extended in either direction. Symbols must
    be integers from 0 up to the sequence length.
    """
    lce = LongestCommonExtension(symbols)
    runs_per_order = []
    # Indices -1 and n both read this sentinel, which matches no real symbol.
    padded = np.append(symbols, -1)
    for sort_keys in (symbols, -symbols):
        lengths, groups = lyndon_array(sort_keys)
        roots = np.arange(len(symbols))
        ends = roots + lengths
        is_candidate = (padded[roots] == padded[ends]) | (
            padded[roots - 1] == padded[ends - 1]
        )
        # Skip a root that directly follows an identical one, since both belong to the same run.
        is_candidate[ends[np.append(groups, -1)[ends] == groups]] = False
        roots = roots[is_candidate]
        ends = ends[is_candidate]
        periods = lengths[is_candidate]
        left_lce = lce.backward(roots, ends)
        right_lce = lce.forward(roots, ends)
        runs = np.column_stack(
            [roots - left_lce, periods, left_lce + periods + right_lce]
        )
        runs_per_order.append(runs[runs[:, 2] >= np.maximum(min_length, 2 * periods)])
    return np.unique(np.concatenate(runs_per_order), axis=0)
