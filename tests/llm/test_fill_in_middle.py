"""Rearranged texts against plain string work, and round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from shelfrank.llm.fill_in_middle import fill_in_middle, restored_text

ODD = [None, "", "\n", "\n\n", "a", "a<P>b\nc", "<M>", "é\n\nß<S\n>", "<\n<\n<P\n>", "x" * 100_000 + "\ny", "one\ntwo\nthree"]


def plain(doc_id, text):
    """The same result by list slices over lines."""
    text, h = text or "", hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k : k + 8], 16) for k in range(0, 32, 8))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h4 % 100 < 50:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_plain_slices_and_restore_the_texts(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["a", "é", "\n", "<", "P>", " b"], k=rng.randint(1, 40))) for _ in range(300)]
    rows = [*enumerate(texts, start=-2), (5, texts[5]), (None, "one\ntwo\nthree")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, form string, n int")
    made = fill_in_middle(spark, docs)
    found = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", restored_text(F.col("output"), F.col("form")).alias("back")).collect()
    key = lambda row: tuple(str(x) for x in row)
    expected = [(i, *plain(i, t), hashlib.sha256(plain(i, t)[4].encode()).hexdigest(), t or "") for i, t in rows]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_the_share_of_rearranged_texts_is_a_parameter(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one\ntwo").alias("text"))
    forms = [r["form"] for r in fill_in_middle(spark, docs, rate_percent=30, spm_percent=0).collect()]
    assert 80 < forms.count("psm") < 160 and forms.count("psm") + forms.count("plain") == 400


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
