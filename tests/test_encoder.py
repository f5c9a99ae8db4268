"""The hashed encoder against counts made by hand."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfrank.functions.vectors import hashed_embedding

TEXTS = ["Red chair, red table", "été 日本 x_1", "--", "", None]


def _by_hand(words, dims):
    counts = np.zeros(dims)
    for word in words:
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dims] += 1
    return (counts / np.sqrt((counts * counts).sum())).astype(np.float32).tolist()


def test_vectors_are_unit_length_counts_of_token_buckets(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    for dims in (3, 768):
        found = {r["id"]: r["v"] for r in texts.select("id", hashed_embedding(F.col("text"), dims).alias("v")).collect()}
        assert found == {0: _by_hand(["red", "chair", "red", "table"], dims), 1: _by_hand(["été", "日本", "x_1"], dims), 2: None, 3: None, 4: None}


def test_a_filter_on_the_vector_does_not_encode_twice(spark):
    texts = spark.createDataFrame([("a b",)], "text string")
    plan = texts.select(hashed_embedding(F.col("text")).alias("v")).where("v is not null")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
