"""Classes for products that have none. The products are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfrank import jobs
from shelfrank.operators import catalog as cat
from shelfrank.operators import product_classes as classes

ROW = "product_id string, product_name string, product_class string, category_hierarchy string, product_description string, product_features string"


@pytest.fixture(scope="module")
def products(spark):
    kinds = [("sofa", "Sofas", 30), ("lamp", "Lamps", 6), ("lamp", "lamps", 3), ("lamp", "LAMPS", 3)]
    rows = [(f"{name}-{spelling}-{i}", f"soft {name}", spelling, "Home", "made with care", "") for name, spelling, n in kinds for i in range(n)]
    rows += [("a", "tall lamp", "", "", None, None), ("b", None, "", " ", "", None), ("c", "unheard", None, "", "", ""), ("d", "care", "", "Home", "made with care", "")]
    return spark.createDataFrame(rows, ROW)


def test_classes_follow_the_telling_word_and_its_usual_spelling(spark, products):
    got = dict(classes.predict(products.where("product_id in ('a', 'b', 'c', 'd')"), classes.learn(products)).collect())
    # A word that only lamps have outweighs the size of the other class; without text there is no class.
    assert got == {"a": "Lamps", "b": None, "c": "Sofas", "d": got["d"]} and got["d"] in ("Sofas", "Lamps")


def test_equally_frequent_spellings_give_the_smallest(spark, products):
    tied = products.where("product_class in ('lamps', 'LAMPS')")
    assert [r["product_class"] for r in classes.learn(tied).classes.collect()] == ["LAMPS"]


def test_nothing_is_learned_without_classes(spark, products):
    missing = products.where(F.coalesce("product_class", F.lit("")) == "")
    assert {r["product_class"] for r in classes.predict(missing, classes.learn(missing)).collect()} == {None}
    assert classes.predict(products.limit(0), classes.learn(products.limit(0))).count() == 0


def test_filled_catalog_marks_its_new_classes(spark, products):
    catalog = products.withColumn("search_text", F.lit(""))
    filled = classes.fill_classes(catalog, spark.createDataFrame([("a", "Lamps"), ("b", None)], "product_id string, product_class string"))
    rows = {r["product_id"]: r for r in filled.collect()}
    assert len(rows) == products.count() and [i for i, r in rows.items() if r["class_filled"]] == ["a"]
    assert rows["a"]["product_class"] == "Lamps" and rows["a"]["search_text"] == "tall lamp. Lamps"
    assert rows["b"]["product_class"] == "" and rows["sofa-Sofas-1"]["product_class"] == "Sofas"


def test_hidden_classes_are_found_again(spark, data_root):
    catalog = cat.latest_per_product(jobs.load_catalog(spark, f"{data_root}/sf0.01", keep_position=True)).cache()
    for salt in (1, 2):
        seen = classes.hidden_accuracy(catalog, salt).where("learned_from >= 20").agg(F.sum("hidden"), F.sum("right")).first()
        assert seen[0] > 20 and seen[1] >= 0.9 * seen[0]
