"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare word sequences all work on these arrays: a word is
a maximal run of the bytes a class allows, so the work is a handful of passes
over the joined bytes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash

_ASCII_SPACE = [0x20, *range(0x09, 0x0E)]


def _byte_class(members) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~_byte_class(_ASCII_SPACE)
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALNUM = _byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

#: Texts are joined and hashed in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
_SLICE = 1 << 20
_LONG_WORD = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    global _powers
    if _powers is None:
        size, tables = _SLICE + 2 * _LONG_WORD, []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a block of texts.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``; a word's
    bytes are ``data[starts[k]:ends[k]]``, and text ``i`` begins at
    ``firsts[i]`` of ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    data: np.ndarray

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(texts: Sequence[bytes | None], size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in blocks of about ``size`` bytes, with the first index; null counts as empty."""
    first, held, total = 0, [], 0
    for i, text in enumerate(texts):
        if held and total + len(text or b"") > size:
            yield first, held
            first, held, total = i, [], 0
        held.append(text or b"")
        total += len(text or b"") + 1
    if held:
        yield first, held


def split_words(texts: list[bytes], word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of a block of texts; ``lower`` folds A-Z first."""
    firsts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    return Words(_hashed(data, starts, ends), np.searchsorted(starts, firsts), starts, ends, firsts, data)


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of words, from running sums; very long words are hashed one by one."""
    out, (powers, inverse) = np.empty(len(starts), np.uint64), _power_tables()
    long = np.flatnonzero(ends - starts > _LONG_WORD)
    k = 0
    while k < len(starts):
        if ends[k] - starts[k] > _LONG_WORD:
            k += 1
            continue
        stop = int(np.searchsorted(starts, starts[k] + _SLICE))
        after = np.searchsorted(long, k)
        if after < len(long):
            stop = min(stop, int(long[after]))
        low, high = int(starts[k]), int(ends[stop - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        part = data[low:high].astype(np.uint64)
        part += np.uint64(1)
        part *= powers[: high - low]
        np.cumsum(part, out=sums[1:])
        at = starts[k:stop] - low
        out[k:stop] = (sums[ends[k:stop] - low] - sums[at]) * inverse[at]
        k = stop
    for k in long:
        out[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes())
    return mix(out)


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside one text, and the word each begins at."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total, factor = np.zeros(n, np.uint64), _BASE
    for j in range(width):
        total += words.hashes[j : j + n] * np.uint64(factor)
        factor = (factor * _BASE + 2) & _MASK
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at


def sums_by_text(per_word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of a value per word over each text."""
    running = np.concatenate(([0], np.cumsum(per_word, dtype=np.int64)))
    return running[bounds[1:]] - running[bounds[:-1]]
