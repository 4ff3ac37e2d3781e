"""Ranks in a sequence of small integers, by a wavelet matrix.

Each level holds one bit of every symbol, packed into 64-bit words with running
counts, and sorts the symbols by that bit for the next level.  Counting a symbol
up to any place then takes one look-up per level, for many places at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class BitPlane:
    """A row of bits that tells how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Rank queries over ``symbols``, integers below ``2 ** levels``."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = list(range(levels))[::-1]
        self.planes = []
        for level in self.levels:
            bits = (symbols >> level & 1).astype(bool)
            self.planes.append(BitPlane(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each place."""
        first, last = np.zeros(len(places), np.int64), places
        for level, plane in zip(self.levels, self.planes):
            first_ones, last_ones = plane.ones(first), plane.ones(last)
            if symbol >> level & 1:
                first, last = plane.zeros + first_ones, plane.zeros + last_ones
            else:
                first, last = first - first_ones, last - last_ones
        return last - first

    def count(self, symbols: Iterable[int], places: np.ndarray) -> np.ndarray:
        """How many of ``symbols`` stand before each place."""
        return sum(self.rank(symbol, places) for symbol in symbols)

    def find(self, symbols: Iterable[int], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` on with ``counts`` of ``symbols`` before it, or ``high``, by bisection on ranks."""
        while (low < high).any():
            middle = (low + high) >> 1
            reached = self.count(symbols, middle) >= counts
            low, high = np.where(reached, low, np.minimum(middle + 1, high)), np.where(reached, middle, high)
        return high
