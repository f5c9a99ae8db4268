"""Catalog files and preparation on small inline inputs."""

from __future__ import annotations

import pytest

from shelfrank.operators import catalog as cat

PRODUCTS_TSV = (
    "product_id\tproduct_name\tproduct_class\tcategory hierarchy\tproduct_description\tproduct_features"
    "\trating_count\taverage_rating\treview_count\n"
    "1\tsolid wood platform bed\tBeds\tFurniture/Bedroom Furniture/Beds\ta sturdy bed frame"
    "\tcolor:brown|material:wood\t10.0\t4.5\t8.0\n"
    "2\tbrass reading lamp\tLamps\tLighting/Table Lamps\tdims in three steps\tbulb:E14\t7.0\t4.1\t5.0\n"
    "3\tround hallway mirror\tMirrors\tDecor/Mirrors\tno frame\t\t\t\t\n"
)


def _write(tmp, name, text):
    p = tmp / name
    p.write_text(text, encoding="utf-8")
    return str(p)


def test_grades_and_blank_ids(spark):
    raw = spark.createDataFrame(
        [(1, "q1", "1", "Exact"), (2, "q1", "2", " irrelevant "), (3, "q2", "3", "PARTIAL"), (4, "q2", "4", "Unsure"),
         (5, " ", "5", "exact"), (6, "q3", "6", "")],
        "id bigint, query_id string, product_id string, label string")
    got = sorted((r["id"], r["grade"]) for r in cat.prepare_judgments(raw).collect())
    assert got == [(1, 2), (2, 0), (3, 1)]


def test_numbers_parse_as_float_then_truncate(spark):
    df = spark.createDataFrame([("98.0",), ("7.9",), ("-2.5",), ("n/a",), ("",), ("-",), (" 12.000000 ",)], "v string")
    from shelfrank.functions.text import parse_count

    assert [r[0] for r in df.select(parse_count("v")).collect()] == [98, 7, -2, 0, 0, 0, 12]


def test_ids_sort_as_strings(spark):
    queries = spark.createDataFrame([("10", "a"), ("2", "b")], "query_id string, query string")
    judgments = spark.createDataFrame([(1, "10", "p", 2), (2, "2", "p", 2)],
                                      "id bigint, query_id string, product_id string, grade int")
    from shelfrank.operators.sampling import select_judged_queries

    order = [r["query_id"] for r in select_judged_queries(queries, judgments, 0).orderBy("position").collect()]
    assert order == ["10", "2"]
