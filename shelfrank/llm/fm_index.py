"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence have their place noted in the index.
SAMPLE_EVERY = 8


class WaveletRanks:
    """Counts of a symbol before a position, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.ones, self.zeros, self.shifts = [], [], range(levels - 1, -1, -1)
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol[i]`` among the first ``before[i]`` places."""
        low, high = np.zeros_like(before), before
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros, strict=True):
            one = ((symbol >> shift) & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def at(self, place: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        symbol = np.zeros_like(place)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            one = ones[place + 1] - ones[place]
            symbol = 2 * symbol + one
            place = np.where(one == 1, zeros + ones[place], place - ones[place])
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared length; the last symbol must be the only 0."""
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        pair = rank * (len(rank) + 1) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        new = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        width *= 2


class FMIndex:
    """Index of a sequence of symbols from 1 up to below ``alphabet``; 0 is reserved."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        symbols = np.append(symbols.astype(np.int64), 0)
        order = suffix_order(symbols)
        last = symbols[order - 1]  # the symbol before each suffix, in suffix order
        self.size = len(symbols)
        self.ranks = WaveletRanks(last, (alphabet - 1).bit_length())
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.noted = order % SAMPLE_EVERY == 0
        self.places = order[self.noted]
        self.noted_before = np.cumsum(self.noted) - 1

    def count(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each row of ``patterns``, by backward search."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, k]
            first = self.smaller[symbol]
            low, high = first + self.ranks.rank(symbol, low), first + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions of suffixes in the sequence, walking back to the nearest noted one."""
        at, steps, out = suffixes.copy(), 0, np.empty(len(suffixes), np.int64)
        open_ = np.arange(len(suffixes))
        while len(open_):
            here = at[open_]
            known = self.noted[here]
            out[open_[known]] = self.places[self.noted_before[here[known]]] + steps
            open_, here = open_[~known], here[~known]
            symbol = self.ranks.at(here)
            at[open_] = self.smaller[symbol] + self.ranks.rank(symbol, here)
            steps += 1
        return out
