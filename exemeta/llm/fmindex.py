"""FM-index: counts and finds phrases in a text of whole numbers by backward search."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text, the index keeps where a suffix starts.
SAMPLED = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of the suffixes that start there.

    Zeros separate texts, and the last symbol is one. They sort by position, so no comparison passes
    the end of a text. Each round doubles the compared length of the suffixes that are still tied.
    """
    n = len(symbols)
    breaks = symbols == 0
    first = symbols + int(breaks.sum())
    first[breaks] = np.arange(breaks.sum())
    order = np.argsort(first, kind="stable")
    rank = np.empty(n, np.int64)

    def number(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes in these slots by the start of their group of equal keys; return open slots."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        sizes = np.diff(np.append(np.flatnonzero(new), len(keys)))
        rank[order[slots]] = np.repeat(slots[new], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    tied, length = number(np.arange(n), first[order]), 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * n + rank[starts + length]
        by_key = np.argsort(keys, kind="stable")
        order[tied] = starts[by_key]
        tied, length = number(tied, keys[by_key]), 2 * length
    return order


class Bits:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) != 0

    def ones(self, i: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.words[i >> 6] & below)


class WaveletTree:
    """Symbols by their bits, highest first; counts a symbol before a position in one step per bit.

    Each level keeps the order within equal higher bits, all zeros before all ones.
    """

    def __init__(self, symbols: np.ndarray, width: int):
        self.levels: list[tuple[int, int, Bits]] = []
        for shift in range(width - 1, -1, -1):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, len(ones) - int(ones.sum()), Bits(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``i``."""
        start = np.zeros_like(i)
        for shift, zeros, bits in self.levels:
            one = symbols >> shift & 1 == 1
            before, ahead = bits.ones(i), bits.ones(start)
            i = np.where(one, zeros + before, i - before)
            start = np.where(one, zeros + ahead, start - ahead)
        return i - start

    def at(self, i: np.ndarray) -> np.ndarray:
        """The symbols at positions ``i``."""
        symbols = np.zeros_like(i)
        for shift, zeros, bits in self.levels:
            one, before = bits[i], bits.ones(i)
            symbols |= one.astype(np.int64) << shift
            i = np.where(one, zeros + before, i - before)
        return symbols


class FMIndex:
    """Index of texts of positive numbers, each ended by a zero."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.asarray(symbols, np.int64)
        order = suffix_order(symbols)
        most = int(symbols.max(initial=0))
        self.tree = WaveletTree(symbols[order - 1], max(1, most.bit_length()))
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=most + 1))])
        # The walk back from a row ends at a sampled position, at the latest where its text begins.
        kept = order % SAMPLED == 0
        kept |= symbols[order - 1] == 0
        self.sampled, self.places = Bits(kept), order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows ``low`` to ``high`` that start with each phrase; phrases are right-aligned table rows."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.starts[-1])
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            alive = alive[(lengths[alive] >= back) & (high[alive] > low[alive])]
            symbol = phrases[alive, -back]
            known = symbol < len(self.starts) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.starts[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.starts[symbol] + self.tree.rank(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while True:
            open_ = open_[~self.sampled[rows[open_]]]
            if not len(open_):
                return self.places[self.sampled.ones(rows)] + steps
            symbols = self.tree.at(rows[open_])
            rows[open_] = self.starts[symbols] + self.tree.rank(symbols, rows[open_])
            steps[open_] += 1
