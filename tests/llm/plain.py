"""Plain versions of the text corpus results, on Python lists and without any index, hash or window trick."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

_SPACE_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_ALNUM_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None, lower: bool = True) -> list[bytes]:
    data = (text or "").encode()
    return _SPACE_WORDS.findall(data.lower() if lower else data)


def near_copies(docs: list[tuple[int, str | None]], width: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each document, from all pairs of distinct ids."""
    sets = {}
    for doc_id, text in docs:
        words = _words(text)
        sets[doc_id] = frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()
    top = {doc_id: doc_id for doc_id in sets}

    def root(x: int) -> int:
        while top[x] != x:
            x = top[x]
        return x

    by_size = sorted((len(s), doc_id) for doc_id, s in sets.items() if s)
    for i, (size, a) in enumerate(by_size):
        for larger, b in by_size[i + 1 :]:
            if 100 * size < percent * larger:
                break
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (size + larger - shared):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {doc_id: (len(s), root(doc_id)) for doc_id, s in sets.items()}


def contamination(text: str | None, benchmark: list[tuple[object, str | None]]) -> tuple[int, int, str]:
    """Words, hit words, and the joined ids of the items found in a text."""
    fold = lambda t: _ALNUM_WORDS.findall((t or "").encode().lower().decode())
    words, hit, named = fold(text), set(), set()
    places: dict[str, list[int]] = {}
    for at, word in enumerate(words):
        places.setdefault(word, []).append(at)
    for name, item in benchmark:
        own = fold(item)
        width = min(10, len(own))
        for k in range(len(own) - width + 1 if width else 0):
            for at in places.get(own[k], []):
                if words[at : at + width] == own[k : k + width]:
                    hit.update(range(at, at + width))
                    named.add(str(name))
    return len(words), len(hit), ",".join(sorted(named))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of eight."""
    words = _words(text, lower=False)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for at, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(at, at + 8))
    lines = [line for line in (text or "").split("\n") if _words(line)]
    return (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def word_scores(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int, float]]:
    """Tokens, known tokens, training tokens and log10 score by smoothed word frequency."""
    tokens = {doc_id: [*_words(text), None] for doc_id, text in docs}
    c = Counter(t for doc_id, own in tokens.items() if zlib.crc32(str(doc_id).encode()) % 5 != 1 for t in own)
    n, v = sum(c.values()), len(c)
    return {doc_id: (len(own), sum(t in c for t in own), n, sum(math.log10((c[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
            for doc_id, own in tokens.items()}


def conversation(turns: list[tuple[str | None, str | None]]) -> tuple[int, str, int, str]:
    """Turns, their digest, and size and digest of all assistant texts."""
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()
