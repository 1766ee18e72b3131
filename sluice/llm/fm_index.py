"""FM-index over word sequences: finds all places of a phrase by backward search."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a place, on bit-packed levels."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            zeros = len(ones) - int(ones.sum())
            self.levels.append((shift, packed, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each place comes to lie among the copies of its symbol on the last level."""
        for shift, packed, before, zeros in self.levels:
            word = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            places = np.where((symbols >> shift) & 1 == 1, zeros + ones, places - ones)
        return places


class FMIndex:
    """Index of a sequence of symbols (0 separates texts) for phrases of up to ``longest`` symbols.

    Suffixes are sorted by as many symbols as phrases can have, which is all
    that backward search looks at.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        rank, reach = symbols.astype(np.int64), 1
        while reach < longest + 1:
            later = np.concatenate([rank[reach:], np.zeros(min(reach, len(rank)), np.int64)])[: len(rank)]
            rank = np.unique(rank << 32 | later, return_inverse=True)[1].astype(np.int64)
            reach *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        size = int(symbols.max()) + 1
        counts = np.bincount(symbols, minlength=size)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.tree = WaveletMatrix(symbols[self.suffixes - 1], max(1, (size - 1).bit_length()))
        own = np.arange(size)
        self.shift = self.starts[:-1] - self.tree.follow(own, np.zeros(size, np.int64))

    def search(self, symbols: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Suffix ranges of the phrases of ``length`` symbols that start at ``places`` and occur more than once.

        Returns the places' positions in ``places`` and the ranges' ends. A
        phrase is given up as soon as one occurrence remains, which is its own.
        """
        active = np.arange(len(places))
        last = symbols[places + length - 1]
        low, high = self.starts[last], self.starts[last + 1]
        for step in range(length - 2, -1, -1):
            several = high - low > 1
            active, low, high = active[several], low[several], high[several]
            next_ = symbols[places[active] + step]
            low, high = (self.shift[next_] + self.tree.follow(next_, ends) for ends in (low, high))
        several = high - low > 1
        return active[several], low[several], high[several]
