"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) for constant-time rank queries (symbol counts in a prefix)."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np

_WORD_BITS = 64


class _BitVector:
    """A packed bit vector with a cumulative popcount before each machine word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self._zeros = len(bits) - self._ones_before[-1]

    def descend(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next level for symbols with this bit, where zeros are stably partitioned before ones."""
        word_indices, bit_offsets = np.divmod(positions, _WORD_BITS)
        low_bits_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        ones = self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )
        return self._zeros + ones if bit else positions - ones


class WaveletMatrix:
    """A sequence of symbols below 2^`depth`, stored as one bit vector per level, each stably sorted by the previous level."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._levels: list[tuple[int, _BitVector]] = []
        for shift in reversed(range(depth)):
            bits = (symbols & (1 << shift)) != 0
            self._levels.append((shift, _BitVector(bits)))
            if shift:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: Collection[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of `symbols` before each position."""
        counts = np.zeros(len(positions), np.int64)
        for symbol in symbols:
            level_positions = np.append(positions, 0)
            for shift, level in self._levels:
                level_positions = level.descend(symbol >> shift & 1, level_positions)
            counts += level_positions[:-1] - level_positions[-1]
        return counts

    def select(
        self,
        symbols: Collection[int],
        counts: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Binary search for the first position preceded by `counts` occurrences of `symbols`, counting from `starts`.

        Returns the stop position for ranges with too few occurrences before `stops`.
        """
        target_ranks = self.rank(symbols, starts) + counts
        low = starts
        high = stops
        while (low < high).any():
            mid = (low + high) // 2
            is_reached = self.rank(symbols, mid) >= target_ranks
            low = np.where(is_reached, low, mid + 1)
            high = np.where(is_reached, mid, high)
        return high
