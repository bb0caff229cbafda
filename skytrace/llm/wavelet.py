"""A wavelet matrix: how often each symbol occurs before any place of a sequence.

The sequence is stored bit by bit, highest bit first; after each bit its symbols
are parted into those without and those with the bit. A count then follows one
place through all levels, so it takes as many steps as a symbol has bits.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Bits in words of 64, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Ranks in a sequence of symbols below 2**bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs before each place."""
        start, at = np.zeros(1, np.int64), places
        for bit, ranks in self.levels:
            if symbol >> bit & 1:
                start, at = ranks.zeros + ranks.ones(start), ranks.zeros + ranks.ones(at)
            else:
                start, at = start - ranks.ones(start), at - ranks.ones(at)
        return at - start

    def count(self, symbols: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        """How many of `symbols` together occur before each place."""
        return sum((self.rank(s, places) for s in symbols), np.zeros(len(places), np.int64))

    def select(self, symbols: tuple[int, ...], counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place between `low` and `high` of the symbol with `counts` of `symbols` before it, by bisection.

        `high` where there are no more than `counts` of them before `high`.
        """
        low, high = low.copy(), high.copy()
        # A search that has ended at the sequence's end must not look beyond it while others go on.
        while (open_ := low < high).any():
            middle = (low + high) // 2
            reached = self.count(symbols, np.minimum(middle + 1, high)) > counts
            high = np.where(open_ & reached, middle, high)
            low = np.where(open_ & ~reached, middle + 1, low)
        return low
