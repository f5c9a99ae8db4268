"""Searches that take only a few rows from each shard of products."""

from pyspark.sql import functions as F

from shelfrank.operators import ranking
from shelfrank.operators.ranking import best_of_shards, depth_per_shard, shard_of, top_k
from shelfrank.operators.vector_search import MAX_CELL_PRODUCTS, grid_size, task_keys

SHARDS, K = 8, 20


def _search_of(pairs, asked_depths):
    def search(queries, depth):
        asked_depths.append(depth)
        shard = pairs.join(queries, pairs["query_id"].eqNullSafe(queries["asked"])).withColumn("shard", shard_of(SHARDS))
        return top_k(shard, ["query_id", "shard"], depth).select("asked", "product_id", "score")

    return search


def test_many_shards_give_the_same_best_rows_from_fewer_candidates(spark):
    queries = spark.createDataFrame([("a",), ("b",), (None,)], "asked string")
    products = spark.range(2000).select(F.col("id").cast("string").alias("product_id"))
    shard = shard_of(SHARDS)
    # All good products of query b lie in one shard, which has more than it is first asked for.
    score = F.when(F.col("query_id").eqNullSafe("b") & (shard == 3), 1000.0).otherwise(0.0) + F.pmod(F.xxhash64("product_id", "query_id"), F.lit(50))
    pairs = products.crossJoin(queries.select(F.col("asked").alias("query_id"))).withColumn("score", score)
    depths = []
    found = best_of_shards(_search_of(pairs, depths), queries, K, SHARDS, "asked").collect()
    expected = top_k(pairs, "query_id", K).select("query_id", "rank", "product_id", "score").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, expected)))
    assert depths == [depth_per_shard(K, SHARDS), K] and depths[0] < K


def test_few_shards_are_asked_for_all_rows():
    assert depth_per_shard(10, 1) == 10
    assert depth_per_shard(50, 12) < 25
    assert ranking.SEARCHED_AGAIN < 1e-3


def test_each_cell_of_a_search_has_a_task_of_its_own(spark):
    for cells in (1, 7, 24):
        keys = spark.createDataFrame([(key,) for key in task_keys(spark, cells)], "id bigint")
        assert keys.repartition(cells, "id").select(F.spark_partition_id()).distinct().count() == cells


def test_shards_keep_all_cores_busy():
    assert grid_size(1, 12 * MAX_CELL_PRODUCTS, 8) == (1, 16)
    assert grid_size(1, 12 * MAX_CELL_PRODUCTS, 12) == (1, 12)
