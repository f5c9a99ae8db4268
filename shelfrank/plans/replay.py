"""Replay served queries under two strategies, before the default one changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import utrim
from shelfrank.functions.vectors import hashed_embedding
from shelfrank.operators.fusion import RRF_WINDOW, hybrid_rrf
from shelfrank.operators.text_index import TextIndex, text_search
from shelfrank.operators.vector_search import vector_search
from shelfrank.session import cut_lineage

PAGE = 10


def served_queries(log: DataFrame) -> DataFrame:
    """``query, requests``: distinct texts, case and white space aside, with their distinct requests; blank ones drop out."""
    text = F.regexp_replace(utrim(F.lower("query")), r"(?U)\s+", " ")
    return log.select(text.alias("query"), "request_id").where(F.col("query") != "").groupBy("query").agg(
        F.count_distinct("request_id").alias("requests"))


def replay(served: DataFrame, text_index: TextIndex, products: DataFrame) -> DataFrame:
    """What of each query's first page stays when vector search gives way to hybrid search.

    ``kept``: products on both pages; ``first_kept``: whether both start with
    the same product, null when both are empty; ``best_new``: the best product
    that only the hybrid page has. Each text is searched once, however often it
    was asked.
    """
    served = cut_lineage(served)
    asked = served.select(F.col("query").alias("query_id"), "query")
    vectors = asked.select("query_id", hashed_embedding(F.col("query")).alias("qvec")).where("qvec is not null")
    near = cut_lineage(vector_search(vectors, products, k=RRF_WINDOW))
    fused = hybrid_rrf(text_search(text_index, asked, k=RRF_WINDOW), near, k=PAGE)
    nothing = F.lit(None).cast("int")
    places = near.where(F.col("rank") <= PAGE).select("query_id", "product_id", F.col("rank").alias("old"), nothing.alias("new")).unionByName(
        fused.select("query_id", "product_id", nothing.alias("old"), F.col("rank").alias("new")))
    both = places.groupBy("query_id", "product_id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    only_new = F.when(F.col("old").isNull(), F.col("new"))
    pages = both.groupBy(F.col("query_id").alias("query")).agg(
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).cast("int").alias("kept"),
        (F.count_if((F.col("old") == 1) & (F.col("new") == 1)) > 0).alias("first_kept"),
        F.min_by("product_id", only_new).alias("best_new"))
    return served.join(pages, "query", "left").select(
        "query", "requests", F.coalesce("kept", F.lit(0)).alias("kept"), "first_kept", "best_new")


def mean_kept(pages: DataFrame) -> DataFrame:
    """``requests, mean_kept``: products kept on the first page of the average request."""
    return pages.agg(F.sum("requests").alias("requests"), (F.sum(F.col("kept") * F.col("requests")) / F.sum("requests")).alias("mean_kept"))
