"""Text corpus results against plain versions, on small random texts with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from shelfrank.llm import chat_windows, decontaminate, near_copies, quality, text_scores
from tests.llm import plain

ODD = [None, "", " \t\n", "Word", "one two", "one  TWO", "é É ß\x0bß \xa0 x", "a b c d e f g h " * 6, "same line\nsame line\n\n \nother", "z" * 70_000 + " tail"]


@pytest.fixture(scope="module")
def texts():
    """Random texts over few words, each with copies that differ in a few places."""
    rng, words = random.Random(5), [f"{c}{i}" for c in "aBç" for i in range(20)]
    found = list(ODD)
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 4)):
            found.append(rng.choice([" ", "\n"]).join(rng.choice(words) if rng.random() < 0.04 else w for w in own))
    return list(enumerate(found, start=1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a") for i, t in texts], "doc_id long, text string, lang string, source string")


def test_near_copies(docs, spark, texts):
    for width in (2, 5):
        found = near_copies.near_copy_groups(spark, docs, width=width).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain.near_copies(texts, width)


def test_contamination(docs, spark, texts):
    items = [(k, " ".join(texts[k][1].split()[:14])) for k in range(12, 60, 7)] + [(900, "b3"), (901, None), (902, "a1, A2!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", decontaminate.passages_column(spark, benchmark, docs["text"]).alias("f")).select("doc_id", "f.*").collect()
    expected = {i: plain.contamination(t, items) for i, t in texts}
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], ",".join(r["item_ids"])) for r in found} == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 5


def test_text_counts(texts):
    found = quality.text_statistics([None if t is None else t.encode() for _, t in texts]).drop(columns="features")
    assert [tuple(r) for r in found.itertuples(index=False)] == [plain.text_counts(t) for _, t in texts]


def test_word_scores(docs, spark, texts):
    expected = plain.word_scores(texts)
    for r in text_scores.score_texts(spark, docs).collect():
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == pytest.approx(expected[r["doc_id"]])


def test_conversations(spark, texts):
    turns = [(i % 7, i, ["user", "assistant", None][i % 3], f"{t or ''}</s>[INST] <|end|>\n<\\|end|>" if i % 5 else t) for i, t in texts]
    windows = chat_windows.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), budget=90, history=30)
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in chat_windows.read_windows(windows).collect()}
    assert found == {c: plain.conversation([(role, text) for conv, _, role, text in turns if conv == c]) for c in range(7)}
    assert hashlib.sha256(b"").hexdigest() not in {x[3] for x in found.values()}
