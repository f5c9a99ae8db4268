"""The Jaccard join against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfrank.llm import jaccard_join
from shelfrank.llm.signature_tree import SignatureTree, bitmap, same_width
from tests.llm import plain

ODD = [None, "", " \t\n", "Word", "word", "one two", "one  TWO", "é É ß\x0bß \xa0 x", "a b c d e f g h " * 6, "z" * 70_000 + " tail"]


@pytest.fixture(scope="module")
def texts():
    """Texts that share a passage, some with several slightly changed copies, so that many similarities lie near the limit."""
    rng = random.Random(9)
    words, passage = [f"w{i}" for i in range(3_000)], " ".join(f"p{i}" for i in range(40))
    found = list(ODD)
    for _ in range(60):
        own = rng.choices(words, k=rng.randint(8, 200))
        for _ in range(rng.choice([1, 1, 3, 12])):
            changed = [rng.choice(words) if rng.random() < 0.02 else w for w in own][: len(own) - rng.randint(0, 9)]
            found.append(" ".join(changed) + (" " + passage if rng.random() < 0.5 else ""))
    return list(enumerate(found + found[-9:-3], start=1))


@pytest.mark.parametrize("settings", [{}, {"block_texts": 7, "block_shingles": 400}, {"width": 2, "percent": 60}])
def test_groups_equal_those_of_all_pairs(spark, texts, settings, monkeypatch):
    if "block_texts" in settings:
        monkeypatch.setattr(jaccard_join, "COMMON", 50)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, component_id long").repartition(5)
    found = jaccard_join.similar_texts(spark, docs, **settings).collect()
    expected = plain.near_copies(texts, settings.get("width", 5), settings.get("percent", 80))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert len(found) == len(texts) and 60 < len({c for _, c in expected.values()}) < len(texts) - 60


def test_repeated_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (5, "other words"), (6, text + " more"), (None, None)]
    found = jaccard_join.similar_texts(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found) == [
        (0, 0, 0), (0, 26, 5), (5, 1, 5), (5, 26, 5), (5, 26, 5), (6, 27, 5)]
    assert jaccard_join.similar_texts(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_tree_leaves_out_no_similar_pair():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 2_000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool[k : k + 150], rng.integers(140, 150), replace=False)) for k in rng.integers(0, 1_800, 150)]
    overlap = lambda a, b: len(np.intersect1d(sets[a], sets[b], assume_unique=True))
    similar = lambda a, b: 10 * overlap(a, b) >= 8 * (len(sets[a]) + len(sets[b]) - overlap(a, b))
    asked = []
    label = SignatureTree(same_width([bitmap(s) for s in sets]), np.array([len(s) for s in sets])).groups(80, lambda a, b: asked.append((a, b)) or similar(a, b))
    linked = [(a, b) for b in range(150) for a in range(b) if similar(a, b)]
    assert linked and all(label[a] == label[b] for a, b in linked)
    assert len(set(label)) > 20 and len(asked) < 150 * 149 / 4
