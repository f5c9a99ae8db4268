"""Aligned tokens against the tokenizer libraries and a plain comparison of byte spans. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfrank.llm import tokenizer_alignment as alignment
from shelfrank.llm.incidence import Incidence

ODD = [None, "", " ", "  ", "a ", " a", "a▁b", "<|endoftext|>", "<s> </s>", "\x00\t\r\n ", "漢字 é \xa0 x", "a" * 3_000, "= " * 50, "7" * 99 + "  \n", "ﬁ 🙂🙂 é"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["chair", " the", " ", "  ", "\n", "\t", "é", "漢字", "🙂", "1234", "'s", ".", " Sofa", "́", "\x85", "\x1c", " ", "-", "zebra"]
    return ODD + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    return list(pairwise([0, *accumulate(map(len, tokens))]))


def test_alignment_equals_compared_byte_spans(spark, texts, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    pair = alignment.tokenizer_pair(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    expected, links = [], []
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")] if text else [[], []]
        tokens = [[own[k] for k in side] for own, side in zip((pair.a_bytes, pair.b_bytes), ids, strict=True)]
        if text and not b"".join(tokens[0]) == (" " + text).encode() == b"".join(tokens[1]):
            ids = tokens = [[], []]
        a_spans, b_spans = map(spans, tokens)
        linked = [(x, y) for x, (s, e) in zip(ids[0], a_spans, strict=True) for y, (t, f) in zip(ids[1], b_spans, strict=True) if s < f and t < e]
        groups, at, shared = [], 0, 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            sides = [[str(k) for k, (s, e) in zip(own, where, strict=True) if at <= s and e <= end] for own, where in zip(ids, (a_spans, b_spans), strict=True)]
            groups.append("|".join(map(",".join, sides)))
            at, shared = end, shared + len(sides[0]) * len(sides[1])
        expected.append((len(ids[0]), len(ids[1]), len(groups), len(linked), shared, ";".join(groups)))
        links.append(linked)
    assert sum(n == 0 for n, *_ in expected) == 3  # null, empty, and one that the piece vocabulary changes

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    found = alignment.align_texts(spark, docs, *files)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_shared_links", "groups"]
    assert [tuple(r[c] for c in columns) for r in found.orderBy("doc_id").collect()] == expected

    held = Counter(p for linked in links for p in set(linked))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    rates = [(sum(held[p] == best[p[0]] for p in linked), sum(held[p] for p in linked)) for linked in links]
    for frequent in (alignment.FREQUENT, 200):  # all pairs in every task, then most of them joined
        alignment.FREQUENT, kept = frequent, alignment.FREQUENT
        rated, pairs = alignment.rate_links(spark, found)
        alignment.FREQUENT = kept
        assert [(r["n_best"], r["count_sum"]) for r in rated.orderBy("doc_id").collect()] == rates
        assert {(r["pair"] >> 32, r["pair"] % 2**32): r["n"] for r in pairs.collect()} == held


def test_an_empty_table_gives_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(spark, alignment.align_texts(spark, docs, *files))[0].count() == 0


def test_products_equal_dense_ones():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n, m, k = rng.integers(1, 9, 3)
        dense = [rng.random(shape) < 0.4 for shape in ((n, m), (k, m))]
        a, b = (Incidence(np.concatenate(([0], np.cumsum(x.sum(axis=1)))), np.nonzero(x)[1], int(m)) for x in dense)
        product = np.zeros((n, k), np.int64)
        for row, column, value in a.times(b.transposed(), block_terms=4):
            product[row, column] = value
        assert (product == dense[0].astype(int) @ dense[1].astype(int).T).all()
