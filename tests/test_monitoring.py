"""What needs judging, how the index grows, and what a feed does to rankings, on rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

from shelfrank.operators.metrics import judgment_pool


def test_pool_holds_unjudged_hits_of_known_queries_and_products(spark):
    runs = spark.createDataFrame(
        [("a", "1", "p", 1, 1.0), ("a", "1", "q", 2, 1.0), ("a", "1", "q", 3, 0.5), ("b", "1", "q", 1, 1.0),
         ("b", "1", "gone", 2, 1.0), ("b", "9", "q", 1, 1.0)], "run_id string, query_id string, product_id string, rank int, score double")
    qrels = spark.createDataFrame([("1", "p", 2)], "query_id string, product_id string, grade int")
    queries = spark.createDataFrame([("1", "lamp")], "query_id string, query string")
    products = spark.createDataFrame([("p", "Lamp"), ("q", "Tall lamp")], "product_id string, product_name string")
    assert [tuple(r) for r in judgment_pool(runs, qrels, queries, products).collect()] == [("1", "q", "lamp", "Tall lamp", 2, 1)]
