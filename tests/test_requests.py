"""Validation of raw search requests and the browser-style query cleaning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank.functions.text import clean_query

COLS = "request_id bigint, query string, strategy string, class string, min_rating string, min_reviews string, k string"

CASES = [
    # request, expected (query, strategy, class, min_rating, min_reviews, k, error)
    ((1, "  sofa  ", "", "", "", "", ""), ("sofa", "vector", "", 0.0, 0, 10, None)),
    ((2, "sofa", " Text ", "Beds", "4.5", "10", "25"), (None, None, None, None, None, None,
                                                         'unknown strategy "Text" (want text, vector, or hybrid)')),
    ((3, "sofa", "hybrid", " Beds ", "4.0 ", "", ""), (None, None, None, None, None, None, "min_rating must be a number")),
    ((4, "sofa", "text", "", "abc", "", ""), (None, None, None, None, None, None, "min_rating must be a number")),
    ((5, "sofa", "text", "", "-1", "2.5", ""), (None, None, None, None, None, None, "min_reviews must be an integer")),
    ((6, "sofa", "text", "", "", "", "0"), (None, None, None, None, None, None, "k must be a positive integer")),
    ((7, "sofa", "text", "", "", "", " 20"), (None, None, None, None, None, None, "k must be a positive integer")),
    ((8, "sofa", "text", "", "", "", "3000000000"), (None, None, None, None, None, None,
                                                     "k must be a positive integer")),
    ((9, "   ", "semantic", "", "abc", "", "x"), (None, None, None, None, None, None,
                                                 'missing required parameter "query"')),
    ((10, "sofa", "hybrid", " Beds ", "3", "-2", "5"), ("sofa", "hybrid", "Beds", 3.0, -2, 5, None)),
    ((11, "sofa", "text", "", "1e1", "+7", "+3"), ("sofa", "text", "", 10.0, 7, 3, None)),
]


def test_clean_query(spark):
    df = spark.createDataFrame([("  Sofá—bed 2 seat! ",), ("日本",), (None,)], "q string")
    got = [r[0] for r in df.select(clean_query(F.coalesce("q", F.lit("")))).collect()]
    assert got == ["Sofbed 2 seat", "", ""]
    twice = df.select(clean_query(clean_query(F.coalesce("q", F.lit(""))))).collect()
    assert [r[0] for r in twice] == got
