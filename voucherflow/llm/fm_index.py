"""A compressed full-text index over sequences of integers.

The Burrows-Wheeler transform of all sequences is kept in a wavelet matrix: a
packed bit vector for each bit of a symbol, with a count for every 64 bits.
Backward search extends a match to the left by one rank query a bit.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)][:-1].astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[end >> 6] + np.bitwise_count(self.words[end >> 6] & mask)


class FMIndex:
    """Index of ``symbols``, in which sequence i has ``lengths[i]`` symbols.

    Matches are followed up to ``limit`` symbols: rows whose suffixes share
    that many form a class, and ``least[row]`` is the smallest owner of the
    sequences in the row's class.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owner: np.ndarray, limit: int):
        self.limit = limit
        # A separator of its own ends each sequence, so no match runs across.
        ends = np.cumsum(lengths + 1) - 1
        text = np.empty(len(symbols) + len(lengths), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[ends] = np.arange(len(lengths))
        self.alphabet, codes = np.unique(symbols, return_inverse=True)
        text[inside] = codes + len(lengths)
        self.first_symbol = len(lengths)
        order, same = self.sort_suffixes(text, limit)
        transform = text[order - 1]
        starts = np.cumsum(np.bincount(text)) - np.bincount(text)
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            bits = (transform >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitVector(bits)))
            transform = np.concatenate([transform[bits == 0], transform[bits == 1]])
        # From a symbol's rows in the last level to its rows in suffix order.
        last = np.zeros(len(starts), np.int64)
        begins = np.flatnonzero(np.r_[True, transform[1:] != transform[:-1]])
        last[transform[begins]] = begins
        self.shift = starts - last
        first = np.flatnonzero(~same)
        sizes = np.diff(np.r_[first, len(text)])
        owners = np.repeat(owner, lengths + 1)[order]
        self.least = np.repeat(np.minimum.reduceat(owners, first), sizes)
        self.low = np.repeat(first, sizes)

    @staticmethod
    def sort_suffixes(text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and whether each shares ``limit`` symbols with the
        one before. Ranks by twice as many symbols follow from pairs of ranks."""
        n, width, rank, by_limit = len(text), 1, text, None
        while True:
            if by_limit is None and 2 * width > limit:
                # Equal ranks at two overlapping places mean equal first symbols.
                shift = np.minimum(np.arange(n) + limit - width, n - 1)
                by_limit = rank, rank[shift]
            later = np.zeros(n, np.int64)
            later[: max(0, n - width)] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + later
            order = np.argsort(key)
            steps = np.r_[False, key[order][1:] != key[order][:-1]]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(steps)
            width *= 2
            if rank[order[-1]] == n - 1 and by_limit is not None:
                a, b = (x[order] for x in by_limit)
                return order, np.r_[False, (a[1:] == a[:-1]) & (b[1:] == b[:-1])]

    def extend(self, row: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """First row of the match with ``symbol`` in front, from the match's first row."""
        for bit, vector in self.levels:
            ones = vector.ones(row)
            row = np.where(symbol >> bit & 1, vector.zeros + ones, row - ones)
        return row + self.shift[symbol]

    def matches(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Stream sequences from right to left. For each position, the smallest
        owner of the ``limit`` symbols from there on, or the largest integer
        where fewer follow. The sequences must be in the index: a match then
        never comes up empty, and its first row stands for all its rows."""
        codes = np.searchsorted(self.alphabet, symbols) + self.first_symbol
        out = np.full(len(symbols), np.iinfo(np.int64).max)
        # Longest first, so that the sequences still being read are the first ones.
        order = np.argsort(-lengths, kind="stable")
        at, left = (np.cumsum(lengths) - 1)[order], lengths[order]
        row = np.zeros(len(order), np.int64)
        for step in range(int(left.max(initial=0))):
            active = int(np.searchsorted(-left, -step, side="left"))
            place = at[:active] - step
            row = self.extend(row[:active], codes[place])
            if step + 1 >= self.limit:
                out[place] = self.least[row]
                # Forget what lies beyond the limit.
                row = self.low[row]
        return out
