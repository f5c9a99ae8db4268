"""The judged sampler: turns worked out by hand, and what holds for any lists."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from shelfrank.operators import sampling


def spark_sample(spark, query_order, judgments, catalog, budget):
    selected = spark.createDataFrame([(i + 1, q) for i, q in enumerate(query_order)], "position int, query_id string")
    j = spark.createDataFrame(judgments, "query_id string, product_id string, grade int")
    ids = spark.createDataFrame([(p,) for p in sorted(catalog)], "product_id string")
    taken = sampling.round_robin_products(selected, j, ids, budget)
    filled = taken.unionByName(sampling.fill_products(taken, ids, budget))
    return [r["product_id"] for r in filled.orderBy("take").collect()]


def test_shared_products_follow_the_turns(spark):
    # q1 ranks a, b and q2 ranks a, c: q1 takes a, q2 skips a and takes c.
    judgments = [("q1", "a", 2), ("q1", "b", 1), ("q2", "a", 2), ("q2", "c", 1)]
    assert spark_sample(spark, ["q1", "q2"], judgments, {"a", "b", "c"}, 2) == ["a", "c"]


def test_unknown_product_costs_a_turn(spark):
    judgments = [("q1", "ghost", 2), ("q1", "a", 1), ("q2", "b", 2)]
    assert spark_sample(spark, ["q1", "q2"], judgments, {"a", "b", "z"}, 2) == ["b", "a"]


def test_budget_is_filled_in_string_id_order(spark):
    judgments = [("q1", "5", 2)]
    assert spark_sample(spark, ["q1"], judgments, {"5", "10", "2", "30"}, 3) == ["5", "10", "2"]


def test_lost_turns_let_others_go_first(spark):
    # q1 loses its first two turns to products nobody sells; q2 takes lamp and rug meanwhile,
    # so q1 finds lamp gone in round three and takes vase.
    judgments = [("q1", "gone-1", 2), ("q1", "gone-2", 2), ("q1", "lamp", 1), ("q1", "vase", 0), ("q2", "lamp", 2), ("q2", "rug", 1), ("q2", "sofa", 0)]
    assert spark_sample(spark, ["q1", "q2"], judgments, {"lamp", "vase", "rug", "sofa"}, 4) == ["lamp", "rug", "vase", "sofa"]


def test_turns_by_hand():
    assert sampling.take_in_turns({1: [("a", 0), ("b", 0)], 2: [("a", 0), ("c", 1)], 3: [("b", 0)]}, 9) == ["a", "b", "c"]
    assert sampling.take_in_turns({1: [("a", 3)], 2: [("b", 0), ("c", 0), ("a", 0)]}, 9) == ["b", "c", "a"]
    assert sampling.take_in_turns({}, 5) == []


lists_of_products = st.dictionaries(st.integers(1, 4), st.lists(st.tuples(st.sampled_from("abcdefgh"), st.integers(0, 2)), max_size=6, unique_by=lambda x: x[0]), max_size=4)


@given(lists=lists_of_products, budget=st.integers(0, 9))
def test_turns_take_each_product_once_and_as_many_as_allowed(lists, budget):
    taken, offered = sampling.take_in_turns(lists, budget), {p for own in lists.values() for p, _ in own}
    assert len(taken) == len(set(taken)) == min(budget, len(offered)) and set(taken) <= offered
    assert taken == sampling.take_in_turns(lists, 99)[:budget]


def test_rank_variant_takes_best_positions(spark):
    selected = spark.createDataFrame([(1, "q1"), (2, "q2")], "position int, query_id string")
    j = spark.createDataFrame([("q1", "a", 2), ("q1", "b", 1), ("q2", "a", 2), ("q2", "c", 1)],
                              "query_id string, product_id string, grade int")
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "product_id string")
    out = sampling.products_by_rank(selected, j, ids, 2).orderBy("position").collect()
    assert [r["product_id"] for r in out] == ["a", "b"]


def test_nothing_to_take_gives_only_fill(spark):
    assert spark_sample(spark, ["q1"], [("q1", "ghost", 0)], {"1", "2"}, 1) == ["1"]
