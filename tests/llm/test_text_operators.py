"""Text corpus operators against plain versions, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.llm import byte_pairs, chat_windows, decontaminate, language, near_copies, quality, text_scores, token_files, url_templates
from shelfrank.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
ENGLISH = "the quick brown fox jumps over a lazy dog while seven wizards mix strange potions in the old stone tower by the quiet river"
ODD = [(1, None, None, None, "x"), (2, "", "en", None, None), (3, " \n\t", "en", "a", None), (4, ENGLISH, "en", "a", "x"), (4, ENGLISH, "en", "a", "x"),
       (5, ENGLISH + " tonight", "en", "a", None), (None, "word", None, "a", None), (6, "x" * 70_000 + " y" * 40, "en", "a", None)]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    """Nulls, empty and long texts, repeated rows and a column named like a result; then no rows at all."""
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def test_every_operator_takes_odd_and_empty_tables(spark, docs):
    n = docs.count()
    assert quality.judge_quality(spark, docs).count() == n
    assert quality.keep_good(spark, docs).columns == docs.columns
    assert language.identify_languages(spark, docs).count() == n
    assert near_copies.near_copy_groups(spark, docs).count() == n
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert byte_pairs.encoding_report(spark, docs, path).count() == n
    benchmark = spark.createDataFrame([("b", None), (None, "quick brown fox")], "item_id string, text string")
    cleaned = decontaminate.remove_passages(spark, docs, benchmark)
    assert cleaned.columns == docs.columns and cleaned.where(F.col("text").contains("quick brown fox")).count() == 0


def test_scores_take_odd_rows(spark):
    rows = text_scores.score_texts(spark, spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(rows) == len(ODD) and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)


def test_unrelated_contexts_never_share_counts():
    rng = random.Random(6)
    texts = [bytes(rng.choices(range(97, 123), k=300_000)) for _ in range(2)]
    keys, n = text_scores.count_contexts(texts)
    seen = Counter(text_scores._LEAD[i:] + t[:i + 1] for t in texts for i in range(5)) + Counter(t[i : i + 6] for t in texts for i in range(len(t) - 5))
    assert {int(k).to_bytes(6): c for k, c in zip(keys, n.tolist(), strict=True)} == seen and len({k[:5] for k in seen}) > 1 << 16
    counts = text_scores.ContextCounts(text_scores._of_order(keys, 5), n)
    (first,) = [k for k in seen if k == texts[0][:6]]
    after = {k[5]: c for k, c in seen.items() if k[:5] == first[:5]}
    ones = sum(c for byte, c in after.items() if byte & 32)  # letters share their first two bits
    odds = counts.odds(text_scores._of_order(np.array([int.from_bytes(first)]), 5))
    assert odds[2, 0] == pytest.approx(np.log((ones + text_scores.PRIOR) / text_scores.PRIOR))


def test_starting_weights_come_from_every_training_text(spark, monkeypatch):
    rng, seen, fit = random.Random(8), [], text_scores.starting_weights
    monkeypatch.setattr(text_scores, "starting_weights", lambda sums: seen.append(fit(sums)) or seen[-1])
    rows = [(i, " ".join(rng.choices(ENGLISH.split(), k=30))) for i in range(800)]
    rows += [(i, "".join(rng.choices("abcdefgh", k=900))) for i in range(800, 830)]
    for n in (800, 830):
        text_scores.score_texts(spark, spark.createDataFrame(rows[:n], "doc_id long, text string")).count()
    keys, n = text_scores.count_contexts([text.encode() + b"\n" for i, text in rows if zlib.crc32(str(i).encode()) % 5 != 1])
    pairs = np.concatenate([text_scores._of_order(keys, order) for order in text_scores.ORDERS])
    expected = fit(text_scores.fit_weights(text_scores.ContextCounts(pairs, np.tile(n, len(text_scores.ORDERS))), keys, n))
    assert seen[1] == pytest.approx(expected, abs=1e-6) and np.abs(seen[1] - seen[0]).max() > 0.01


def test_near_copies_split_over_blocks_stay_together(spark):
    words = [f"w{i}" for i in range(60)]
    copies = [(i, " ".join(w if k != i else "other" for k, w in enumerate(words))) for i in range(30)]
    alone = [(100, " ".join(reversed(words)))]
    found = near_copies.near_copy_groups(spark, spark.createDataFrame(copies + alone, "doc_id long, text string"), width=2, block_shingles=300)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: 0 for i in range(30)} | {100: 100}


def test_odd_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 1100, dtype=np.uint64)
    a, b = (near_copies.odd_sketch(near_copies.minhash(np.sort(x))) for x in (pool[:1000], pool[100:]))
    assert near_copies.estimated_similarity(np.bitwise_count(a ^ b).sum()) == pytest.approx(900 / 1100, abs=0.12)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    for _ in range(50):
        text = rng.integers(1, 5, rng.integers(1, 80))
        index, patterns = FMIndex(text, 5), rng.integers(1, 5, (6, 2))
        for pattern, low, high in zip(patterns, *index.count(patterns), strict=True):
            expected = [i for i in range(len(text) - 1) if (text[i : i + 2] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_stitched_chunks_equal_one_reading():
    rng, alphabet = random.Random(3), ["a", "b", " ", "  ", "\n", "'re", "'", "1", "é", "!", "\xa0", "R"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as held:
        encoder = byte_pairs._encoder(held.read())
    assert isinstance(encoder.library, tiktoken.Encoding)
    for _ in range(800):
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 50)))
        n = -(-len(text) // 9)
        ends = byte_pairs.stitch(text, [byte_pairs.chunk_ends(text[i * 9 : i * 9 + 13], i == n - 1) + i * 9 for i in range(n)])
        expected = encoder.library.encode_ordinary(text)
        assert np.frombuffer(encoder.encode_pieces(text, ends), "<u4").tolist() == np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
        assert encoder.decode(encoder.encode(text)).decode() == text


def test_token_files_give_single_documents(spark, tmp_path):
    docs = spark.createDataFrame([(3, "red lamp"), (1, None), (2, "blue rug " * 9)], "doc_id long, text string")
    files = token_files.write_token_files(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path))
    rows = token_files.read_token_files(spark, files).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["start"]) for r in rows] == [(1, 0), (2, 1), (3, 1 + len(rows[1]["token_ids"]) // 4)]
    readers = [token_files.FrameReader(f["path"]) for f in files.collect()]
    wanted = [ids for r in readers for _, ids in r.documents(r.index["doc_id"] == 3)]
    assert len(wanted) == 1 and wanted[0].astype("<u4").tobytes() == bytes(rows[2]["token_ids"])


def test_names_of_added_tokens_in_a_text_are_single_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files._encoder(file.read())
    for text in ["A lamp<|endoftext|>\nÉ rug, 7", "<|startoftext|>", "no <|ENDOFTEXT|> name"]:
        expected = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.width).tolist() == expected
    assert 49407 in np.frombuffer(encoder.encode("red <|endoftext|>"), encoder.width)


def test_pipeline_returns_token_ids_that_decode_to_the_texts(spark):
    rows = corpus_pipeline.tokenisation(spark, spark.createDataFrame(ODD, SCHEMA), "").collect()
    decode = byte_pairs.default_encoder().decode
    assert sorted(decode(bytes(r["token_ids"])).decode() for r in rows) == sorted(row[1] or "" for row in ODD)
    assert all(r["is_exact"] and 4 * r["n_tokens"] == len(r["token_ids"]) for r in rows)


def test_chat_windows_stay_within_the_budget_in_real_tokens():
    turns = [(("user", "assistant")[i % 2], f"{i} " + "日本語のテキスト" * 6) for i in range(20)]
    encoder = byte_pairs.default_encoder()
    windows = list(chat_windows.budgeted_windows(turns, budget=400, history=150))
    assert len(windows) > 1 and any(w.n_repeated for w in windows)
    assert all(len(encoder.encode(w.text)) <= 4 * 400 for w in windows)


def test_chat_windows_keep_every_turn_once():
    turns = [("system", "be kind")] + [(("user", "assistant")[i % 2], f"turn {i} <|end|> " + "word " * (i % 7)) for i in range(30)]
    learned, new = [], 0
    for window in chat_windows.budgeted_windows(turns, budget=60, history=20):
        new += len(chat_windows._TURN.findall(window.text)) - window.n_repeated
        assert window.text.startswith("<|turn|>system")
        learned += [chat_windows.unescape(window.text[a:b]) for a, b in zip(window.loss[::2], window.loss[1::2], strict=True)]
    assert new == len(turns) and learned == [text for role, text in turns if role == "assistant"]


def test_network_tells_held_out_windows_apart():
    rng = random.Random(4)
    syllables = {"en": ["th", "ing", "er", "wh"], "de": ["sch", "ung", "keit", "ö"]}
    make = lambda lang: "".join(rng.choice([*syllables[lang], " "]) for _ in range(40)).encode()
    labels = ["en", "de"] * 200
    net = language.train([make(x) for x in labels], labels)
    found = language.document_probabilities(net, [make(x) * 9 for x in labels[:60]]).argmax(axis=1)
    assert np.mean([net.languages[k] == x for k, x in zip(found, labels[:60], strict=True)]) > 0.95


def test_url_rules_and_odd_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.Example.com/en/7?x"), (2, "https://www.example.com/en/1#t"), (3, None), (4, "no scheme"), (5, "x://b.net/fr/2")], "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.filter_urls(pages).collect()}
    assert found[1] == ("a.example.com", "/en/7", "example.com/en/", "block")
    assert found[2] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[3] == found[4] == ("", "", None, "allow")  # nothing speaks against them
    assert found[5] == ("b.net", "/fr/2", "net/fr/", "block")


def test_a_sources_next_text_changes_no_verdict_abruptly(spark):
    rng = random.Random(7)
    plain = lambda n: " ".join(rng.choice(ENGLISH.split()) for _ in range(n))
    rows = [(i, plain(60), "en", "wide" if i % 2 else "other") for i in range(500)]
    rows += [(1000 + i, plain(60).title(), "en", "narrow") for i in range(201)]
    schema = "doc_id long, text string, lang string, source string"
    found = []
    for n in (199, 200, 201):  # texts of the narrow source
        judged = quality.judge_quality(spark, spark.createDataFrame(rows[: 500 + n], schema))
        found.append({r["doc_id"]: r["distance"] for r in judged.select("doc.doc_id", "verdict.distance").collect()})
    for before, after in zip(found[:-1], found[1:], strict=True):
        assert all(after[k] == pytest.approx(d, rel=0.15, abs=0.3) for k, d in before.items())


def test_near_copies_with_null_and_repeated_ids(spark):
    other = " ".join(reversed(ENGLISH.split()))
    rows = [(None, ENGLISH), (5, ENGLISH), (6, ENGLISH + " tonight"), (6, other), (7, "one two three"), (7, "one two three"), (8, None), (8, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = near_copies.near_copy_groups(spark, docs).where("n_shingles > 1").select("doc_id", "component_id").collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(None, 5), (5, 5), (6, 5), (6, 6)}
    kept = near_copies.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(5, ENGLISH), (6, other), (7, "one two three"), (8, None), (8, None)], key=str)
