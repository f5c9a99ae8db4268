"""Exact, approximate and compressed vector search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank import jobs
from shelfrank.operators.vector_search import product_side, vector_search


def _plain(queries, products, k, passes=lambda q, p: True):
    """Every query against every product in plain Python: first ``k`` by rounded distance and id."""
    products, out = products.collect(), []
    mat = np.array([p["pvec"] for p in products], float)
    mat /= np.linalg.norm(mat, axis=1, keepdims=True)
    for q in queries.collect():
        if q["qvec"] is None or not any(q["qvec"]):
            continue
        dist = 1 - mat @ (np.array(q["qvec"], float) / np.linalg.norm(q["qvec"]))
        hits = sorted((round(d, 9), p["product_id"]) for d, p in zip(dist.tolist(), products, strict=True) if passes(q, p))
        out += [(q["query_id"], rank, pid, d) for rank, (d, pid) in enumerate(hits[:k], 1)]
    return sorted(out)


def _same(df, plain):
    got = _rows(df)
    assert [r[:3] for r in got] == [r[:3] for r in plain]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in plain], abs=2e-9)


@pytest.fixture(scope="module")
def small(spark, data_root):
    base = f"{data_root}/sf0.01"
    products = product_side(jobs.load_index(spark, base)).cache()
    queries = jobs.query_vectors(jobs.load_queries(spark, base)).cache()
    exact = vector_search(queries, products, k=10).cache()
    return products, queries, exact


def _rows(df):
    return sorted((r["query_id"], r["rank"], r["product_id"], round(r["score"], 9)) for r in df.collect())


def test_result_does_not_depend_on_partitioning(small):
    products, queries, exact = small
    again = vector_search(queries.repartition(3), products.repartition(11), k=10)
    assert _rows(again) == _rows(exact)


def test_ties_zero_vectors_and_string_ids(spark):
    queries = spark.createDataFrame([("q", [1.0, 0.0])], "query_id string, qvec array<float>")
    products = spark.createDataFrame(
        [("2", [2.0, 0.0]), ("10", [1.0, 0.0]), ("zero", [0.0, 0.0]), ("far", [0.0, 1.0]), ("none", None)],
        "product_id string, embedding array<float>")
    got = vector_search(queries, product_side(products), k=3).orderBy("rank").collect()
    assert [r["product_id"] for r in got] == ["10", "2", "far"]
    assert got[0]["score"] == pytest.approx(0.0, abs=1e-12)
    assert got[2]["score"] == pytest.approx(1.0)


def test_exact_search_equals_a_plain_scan(small):
    products, queries, exact = small
    _same(exact, _plain(queries, products, 10))


def test_filtered_search_equals_a_plain_scan(spark, data_root):
    from shelfrank.operators.vector_search import vector_search_per_row_k

    base = f"{data_root}/odd"
    prods = product_side(jobs.load_index(spark, base), with_filters=True)
    q = jobs.query_vectors(jobs.load_queries(spark, base)).select(
        "query_id", "qvec",
        F.when(F.col("query_id").endswith("1"), F.lit("sofas")).alias("f_class"),
        F.when(F.col("query_id").endswith("2"), F.lit(4.0)).otherwise(F.lit(0.0)).alias("f_min_rating"),
        F.when(F.col("query_id").endswith("3"), F.lit(5)).otherwise(F.lit(0)).cast("bigint").alias("f_min_reviews"),
        (F.length("query_id") % 3 + 3).alias("k"))
    found = vector_search(q, prods, k=5, filtered=True)

    def passes(q, p):
        return ((q["f_class"] is None or p["class_key"] == q["f_class"])
                and (q["f_min_rating"] <= 0 or (p["average_rating"] or 0) >= q["f_min_rating"])
                and (q["f_min_reviews"] <= 0 or (p["review_count"] or 0) >= q["f_min_reviews"]))

    _same(found, _plain(q, prods, 5, passes))
    assert _rows(vector_search_per_row_k(q, prods, 5, "query_id", "string")) == _rows(
        found.join(q.select("query_id", "k"), "query_id").where("rank <= k").drop("k"))
