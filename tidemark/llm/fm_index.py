"""A compressed full-text index over whole numbers, searched for many patterns at once.

The index holds the Burrows-Wheeler transform of a sequence in a wavelet tree: one bit
vector per bit of the symbols, with counts of set bits every 64 positions. Backward search
extends a pattern by the symbol before it and narrows the range of suffixes that begin with
it, in constant time per level, whatever the length of the sequence.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Bits:
    """A bit vector that counts the set bits before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.counts = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)).astype(np.int32)

    def before(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[block] + np.bitwise_count(self.blocks[block] & mask)


class WaveletTree:
    """Counts any symbol before any position of a sequence."""

    def __init__(self, sequence: np.ndarray, kinds: int) -> None:
        self.levels = []
        for bit in reversed(range(int(kinds - 1).bit_length())):
            ones = (sequence >> bit & 1).astype(bool)
            self.levels.append((bit, len(ones) - int(ones.sum()), Bits(ones)))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        symbols = np.arange(kinds)
        self.origin = self._descend(symbols, np.zeros(kinds, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, bits in self.levels:
            ones = bits.before(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def before(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.origin[symbols]


def sorted_suffixes(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` symbols at least."""
    rank, width = np.unique(sequence, return_inverse=True)[1].astype(np.int64), 1
    while width < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        width *= 2
    return np.argsort(rank, kind="stable")


class FmIndex:
    """An index of a sequence of symbols under ``kinds``, for patterns of up to ``depth``.

    Symbol 0 ends the sequence and may divide it; patterns don't hold it.
    """

    def __init__(self, sequence: np.ndarray, kinds: int, depth: int) -> None:
        self.depth, self.suffixes = depth, sorted_suffixes(sequence, depth)
        self.starts = np.append(0, np.cumsum(np.bincount(sequence, minlength=kinds)))
        self.tree = WaveletTree(sequence[self.suffixes - 1], kinds)

    def matches(self, text: np.ndarray, ends: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of ``text``: for each of ``ends``, the longest stretch before it that occurs.

        Only stretches of up to ``depth`` symbols that occur ``least`` times count, and those
        that do not reach over the beginning of ``text``. Returns their lengths, and the range
        of ``suffixes`` that begin with each.
        """
        lengths = np.zeros(len(ends), np.int64)
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        open_ = np.arange(len(ends))
        for length in range(1, self.depth + 1):
            open_ = open_[ends[open_] >= length]
            symbols = text[ends[open_] - length]
            first = self.starts[symbols] + self.tree.before(symbols, low[open_])
            last = self.starts[symbols] + self.tree.before(symbols, high[open_])
            found = last - first >= least
            open_ = open_[found]
            low[open_], high[open_], lengths[open_] = first[found], last[found], length
        return lengths, low, high
