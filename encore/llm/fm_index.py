"""A compressed full-text index over words, searched for many patterns at once."""

import numpy as np


class BitVector:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), dtype=np.uint8)
        filled = np.packbits(bits, bitorder="little")
        packed[:len(filled)] = filled
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` symbols at least."""
    _, rank = np.unique(symbols, return_inverse=True)
    compared = 1
    while True:
        pairs = rank * (len(symbols) + 1) + np.roll(rank, -compared)
        order = np.argsort(pairs, kind="stable")
        compared *= 2
        steps = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        if compared >= depth or steps[-1] == len(symbols) - 1:
            return order
        rank = np.empty_like(steps)
        rank[order] = steps


class FMIndex:
    """Finds how often patterns of up to ``depth`` symbols occur in a text.

    The symbols before the sorted suffixes are kept in a wavelet tree: one packed bit
    vector for each bit of a symbol. Symbols are whole numbers from 0.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.length = len(symbols)
        before = symbols[suffix_order(symbols, depth) - 1]
        self.levels = []
        for bit in reversed(range(max(int(symbols.max()), 1).bit_length())):
            ones = (before >> bit) & 1 == 1
            self.levels.append((bit, BitVector(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        counts = np.bincount(symbols)
        every = np.arange(len(counts))
        self.shift = np.cumsum(counts) - counts - self._descend(every, np.zeros_like(every))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector in self.levels:
            ones = vector.ones_before(at)
            at = np.where((symbols >> bit) & 1 == 1, vector.zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple:
        """One step of backward search: the suffix range of each pattern with a symbol put before it."""
        both = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return both[:len(low)] + self.shift[symbols], both[len(low):] + self.shift[symbols]
