"""Trees of token bitmaps that find the similar sets of a group without comparing all of them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FAN_OUT = 8
#: Node pairs taken apart at once.
PAIRS_AT_ONCE = 1024


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bit for each 64-bit token, by its low bits; at least two bits per token, a power of two in all."""
    width = max(64, 1 << int(2 * len(tokens)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(tokens & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def same_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps folded to the narrowest one, a row each."""
    width, out = min(map(len, bitmaps)), np.zeros((len(bitmaps), min(map(len, bitmaps))), np.uint64)
    for row, own in zip(out, bitmaps, strict=True):
        np.bitwise_or.reduce(own.reshape(-1, width), axis=0, out=row)
    return out


class SignatureTree:
    """Sets as leaves; each node above holds the OR of its bitmaps and the range of its set sizes.

    ``bits`` and ``sizes`` describe the sets, best with similar sets close to
    each other. Tokens that fall on a bit already taken are the set's spare
    ones: two sets share at most as many tokens as their bitmaps share bits,
    and the spare ones of either.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        spare = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))

    def may_link(self, level: int, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below both nodes of a pair could be similar, by the most tokens they could share."""
        bits, low, high, spare = self.levels[level]
        most = np.bitwise_count(bits[i] & bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(spare[i], spare[j])
        most = np.minimum(most, np.minimum(high[i], high[j]))
        # Similar are two sets that share at least percent / (100 + percent) of their joint sizes.
        return ((100 + percent) * most >= percent * (low[i] + low[j])) & (100 * high[i] >= percent * low[j]) & (100 * high[j] >= percent * low[i])

    def groups(self, percent: int, confirm: Callable[[int, int], bool] | None = None) -> np.ndarray:
        """A label for each set: the smallest position it is linked with, directly or through others.

        Goes down the tree with itself. Pairs of nodes that can't hold a link,
        and pairs whose sets are all joined already, are not taken apart.
        ``confirm`` decides on pairs of sets; without it those that may be
        similar count as linked.
        """
        label, top = np.arange(len(self.levels[0][1])), len(self.levels) - 1
        start = np.zeros(1, np.int64)
        waiting = [(top, start, start)] if len(label) > 1 else []
        while waiting:
            level, i, j = waiting.pop()
            at = np.arange(0, len(label), FAN_OUT**level)
            least, most = np.minimum.reduceat(label, at), np.maximum.reduceat(label, at)
            keep = np.flatnonzero((np.minimum(least[i], least[j]) < np.maximum(most[i], most[j])))
            keep = keep[self.may_link(level, i[keep], j[keep], percent)]
            i, j = i[keep], j[keep]
            if level == 0:
                for a, b in zip(i.tolist(), j.tolist(), strict=True):
                    if label[a] != label[b] and (confirm is None or confirm(a, b)):
                        low, high = sorted((label[a], label[b]))
                        label[label == high] = low
                continue
            below, child = len(self.levels[level - 1][1]), np.arange(FAN_OUT)
            for low in range(0, len(i), PAIRS_AT_ONCE):
                a = np.repeat(i[low : low + PAIRS_AT_ONCE, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
                b = np.tile(j[low : low + PAIRS_AT_ONCE, None] * FAN_OUT + child, FAN_OUT).ravel()
                real = (a < below) & (b < below) & ((a < b) | ((a == b) & (level > 1)))
                waiting.append((level - 1, a[real], b[real]))
        return label
