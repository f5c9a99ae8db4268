"""BM25 search scores pairs inside its cells and hands on only the best of each query."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfrank.operators.ranking import first_columns, groups_between, near_best
from shelfrank.operators.text_index import bm25_candidates, build_text_index, query_terms, text_search


def _catalog(spark):
    # Invented products: all share one word, so every query meets all of them.
    return spark.range(3000).select(
        F.col("id").cast("string").alias("product_id"),
        F.concat(F.lit("sofa "), F.repeat(F.lit("oak "), (F.col("id") % 7).cast("int")), F.repeat(F.lit("bed "), (F.col("id") % 5).cast("int"))).alias("search_text"))


def test_pairs_beyond_the_best_never_become_rows(spark):
    index = build_text_index(_catalog(spark))
    queries = spark.createDataFrame([("a", "sofa"), ("b", "Oak sofa"), ("c", "bed oak"), ("none", "lamp")], "query_id string, query string")
    found = bm25_candidates(index, queries, 10)
    assert found.count() <= 3 * 10 * 8  # queries with hits, k, and at most 8 cells of 500 products or less
    pairs = query_terms(queries).join(index.postings, "term").groupBy("query_id", "product_id").agg(F.sum("weight").alias("score"))
    plain = {}
    for row in pairs.collect():
        plain.setdefault(row["query_id"], []).append((-round(row["score"], 9), row["product_id"]))
    wanted = {(q, n + 1, p, -s) for q, rows in plain.items() for n, (s, p) in enumerate(sorted(rows)[:10])}
    got = {(r["query_id"], r["rank"], r["product_id"], round(r["score"], 9)) for r in text_search(index, queries).collect()}
    assert got == wanted


def test_first_columns_equal_a_full_sort():
    rng = np.random.default_rng(3)
    costs = np.round(rng.random((20, 5000)), 2)
    costs[rng.random(costs.shape) < 0.3] = np.inf
    costs[4] = np.inf
    tie, depths = rng.permutation(5000), rng.integers(1, 12, 20)
    rows, cols = first_columns(costs, tie, depths)
    for i in range(20):
        order = np.lexsort((tie, costs[i]))[: depths[i]]
        assert cols[rows == i].tolist() == [c for c in order if np.isfinite(costs[i, c])]


def test_the_index_keeps_one_row_per_product(spark):
    index = build_text_index(_catalog(spark))
    assert index.documents.count() == 3000
    assert index.frequencies.count() == 3
    assert index.postings.count() > 2 * 3000


def test_single_precision_costs_lose_none_of_the_best():
    rng = np.random.default_rng(5)
    exact = np.round(rng.random((40, 6000)), 3) - 1
    bounds, visits = np.array([0, 10, 2500, 6000]), rng.random((40, 3)) < 0.7
    depths = rng.integers(1, 30, 40)
    rows, cols = near_best(lambda r, low, high: exact[r, low:high].astype(np.float32), groups_between(bounds), visits, depths, np.full(40, 1e-6))
    open_to = np.repeat(visits, np.diff(bounds), axis=1)
    for i in range(40):
        seen = np.where(open_to[i], exact[i], np.inf)
        last = np.sort(seen)[depths[i] - 1]
        wanted = np.flatnonzero(np.isfinite(seen) & (seen <= last))
        assert set(wanted) <= set(cols[rows == i])
        assert open_to[i][cols[rows == i]].all()
