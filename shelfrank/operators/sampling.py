"""Judged sampling: the small workshop sample and the full data set.

* ``select_judged_queries`` ranks judged queries by their Exact count.
* ``round_robin_products`` spends a product budget across the chosen queries
  turn by turn. Spark reduces each query's list to its first ``budget``
  catalog products, each with the number of turns lost before it, so the one
  sequential step reads at most queries x budget rows.
* ``products_by_rank`` is the order-free variant for large budgets: each
  product's best (position, query order), sorted, cut at the budget.
* ``fill_products`` completes a budget with untaken products in id order.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ranking import global_positions
from shelfrank.session import ship_package


def judged_query_counts(queries: DataFrame, judgments: DataFrame) -> DataFrame:
    """(query_id, query, exact_count) for prepared queries with a judgment."""
    counts = judgments.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("grade") == 2).alias("exact_count")
    )
    return queries.join(counts, "query_id").select("query_id", "query", F.col("exact_count").cast("bigint"))


def select_judged_queries(queries: DataFrame, judgments: DataFrame, n: int = 24) -> DataFrame:
    """(position, query_id, query, exact_count): most Exact judgments first."""
    cand = judged_query_counts(queries, judgments)
    order = [F.col("exact_count").desc(), F.col("query_id").asc()]
    if n > 0:
        top = cand.orderBy(*order).limit(int(n))
        w = Window.orderBy(*order)  # at most n rows
        return top.withColumn("position", F.row_number().over(w)).select(
            "position", "query_id", "query", "exact_count")
    return global_positions(cand, order).select("position", "query_id", "query", "exact_count")


def _query_lists(selected: DataFrame, judgments: DataFrame, catalog_ids: DataFrame, budget: int) -> DataFrame:
    """``qpos, place, product_id, lost``: each query's best ``budget`` catalog products in list order.

    ``lost`` counts the judgments of unknown products that stand directly
    before the product; each of them costs the query a turn.
    """
    judged = judgments.join(selected.select("query_id", F.col("position").alias("qpos")), "query_id")
    known = judged.join(catalog_ids, "product_id", "left_semi").groupBy("qpos", "product_id").agg((-F.max("grade")).alias("worse"))
    in_list = Window.partitionBy("qpos").orderBy("worse", "product_id")
    best = known.withColumn("place", F.row_number().over(in_list)).where(F.col("place") <= int(budget))

    # Unknown products are counted where they stand, never gathered: a query's list has at most ``budget`` entries.
    lists = best.groupBy("qpos").agg(F.collect_list(F.struct("worse", "product_id")).alias("entries"))
    here = F.struct((-F.col("grade")).alias("worse"), F.col("product_id"))
    unknown = judged.join(catalog_ids, "product_id", "left_anti").join(lists, "qpos").select(
        "qpos", (F.size(F.filter("entries", lambda entry: entry < here)) + 1).alias("place"))
    lost = unknown.groupBy("qpos", "place").agg(F.count(F.lit(1)).alias("lost"))
    return best.join(lost, ["qpos", "place"], "left").select("qpos", "place", "product_id", F.coalesce("lost", F.lit(0)).alias("lost"))


def take_in_turns(lists: dict[int, list[tuple[str, int]]], budget: int) -> list[str]:
    """Products in the order queries take them; a list holds (product, turns lost before it).

    The next turn to be played is always the earliest one, then that of the
    first query. Losing turns only moves a query's next turn to a later round.
    """
    turns = [(0, query, 0, False) for query in lists]
    heapify(turns)
    taken: dict[str, None] = {}
    while turns and len(taken) < budget:
        turn, query, place, waited = heappop(turns)
        if place == len(lists[query]):
            continue
        product, lost = lists[query][place]
        if lost and not waited:
            heappush(turns, (turn + lost, query, place, True))
        elif product in taken:
            heappush(turns, (turn, query, place + 1, False))
        else:
            taken[product] = None
            heappush(turns, (turn + 1, query, place + 1, False))
    return list(taken)


def round_robin_products(selected: DataFrame, judgments: DataFrame, catalog_ids: DataFrame, budget: int) -> DataFrame:
    """(product_id, take): products taken turn by turn, in taking order.

    Each turn depends on all before it, so one task plays them, over at most
    queries x budget rows.
    """
    ship_package(selected.sparkSession)

    def play(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["qpos", "place"])
        lists = {q: list(zip(own["product_id"], own["lost"], strict=True)) for q, own in rows.groupby("qpos")}
        taken = take_in_turns(lists, budget)
        return pd.DataFrame({"product_id": pd.Series(taken, dtype=object), "take": pd.Series(range(1, len(taken) + 1), dtype="int32")})

    lists = _query_lists(selected, judgments, catalog_ids, budget).withColumn("all", F.lit(0))
    return lists.groupBy("all").applyInPandas(play, "product_id string, take int")


def fill_products(taken: DataFrame, catalog_ids: DataFrame, budget: int) -> DataFrame:
    """Untaken catalog products in id order, as many as the budget still allows."""
    n_taken = taken.count()
    room = max(0, int(budget) - n_taken)
    if room == 0:
        return taken.sparkSession.createDataFrame([], "product_id string, take int")
    rest = catalog_ids.join(taken, "product_id", "left_anti").orderBy("product_id").limit(room)
    w = Window.orderBy("product_id")  # at most ``room`` rows
    return rest.withColumn("take", (F.row_number().over(w) + F.lit(n_taken)).cast("int"))


def products_by_rank(selected: DataFrame, judgments: DataFrame, catalog_ids: DataFrame, budget: int) -> DataFrame:
    """(position, product_id): products by their best (position, query order)."""
    j = judgments.join(selected.select("query_id", F.col("position").alias("qpos")), "query_id").join(
        catalog_ids, "product_id", "left_semi")
    existing = j.groupBy("qpos", "product_id").agg(F.max("grade").alias("grade"))
    w = Window.partitionBy("qpos").orderBy(F.col("grade").desc(), F.col("product_id").asc())
    listed = existing.withColumn("p", F.row_number().over(w)).where(F.col("p") <= F.lit(int(budget)))
    best = listed.groupBy("product_id").agg(F.min(F.struct("p", "qpos")).alias("b"))
    top = best.orderBy(F.col("b.p"), F.col("b.qpos")).limit(int(budget))
    wt = Window.orderBy(F.col("b.p"), F.col("b.qpos"))  # at most ``budget`` rows
    taken = top.select("product_id", F.row_number().over(wt).cast("int").alias("take"))
    filled = taken.unionByName(fill_products(taken, catalog_ids, budget))
    return filled.select(F.col("take").alias("position"), "product_id")


def sample_tables(selected: DataFrame, products: DataFrame, judgments: DataFrame) -> DataFrame:
    """The sample as one table of kinds: query, product and judgment rows."""
    qs = selected.select(F.lit("query").alias("kind"), F.col("query_id").alias("id"), "query_id",
                         F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("int").alias("grade"))
    ps = products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"),
                         F.lit(None).cast("string").alias("query_id"), "product_id", F.lit(None).cast("int").alias("grade"))
    js = judgments.join(selected.select("query_id"), "query_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi").select(
        F.lit("judgment").alias("kind"), F.col("id").cast("string").alias("id"), "query_id", "product_id", "grade")
    return qs.unionByName(ps).unionByName(js)
