"""The relevance study: search methods by indexes, scored on the judged set.

Every method is built from four ranked legs per query (BM25 and vector, each
with and without the quality filter) computed once per index at depth 25 and
checkpointed, so ten methods cost four searches, not ten. All method runs
are unioned with their method name as ``run_id`` and scored by one grouped
evaluation; a query a method cannot answer scores 0.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ann import AnnIndex, CompressedIndex, ann_search, compressed_search
from shelfrank.operators.fusion import alpha_grid, hybrid_linear, hybrid_rrf, linear_parts
from shelfrank.operators.metrics import mean_metrics, per_query_metrics
from shelfrank.operators.text_index import TextIndex, text_search
from shelfrank.operators.vector_search import vector_search
from shelfrank.session import cut_lineage

STUDY_K = 25
STUDY_ALPHAS = (0.20, 0.35, 0.50, 0.65, 0.80)
QUALITY_MIN_RATING = 4.0
QUALITY_MIN_REVIEWS = 1


def linear_method(alpha: float) -> str:
    return f"hybrid_linear_text_{int(round(alpha * 100)):03d}"


METHODS = ["bm25", "vector", "vector_filtered", "hybrid_rrf", "hybrid_rrf_filtered",
           *[linear_method(a) for a in STUDY_ALPHAS]]


def quality(rating: str = "average_rating", reviews: str = "review_count") -> Column:
    return (F.col(rating) >= QUALITY_MIN_RATING) & (F.col(reviews) >= QUALITY_MIN_REVIEWS)


@dataclass
class Legs:
    text: DataFrame
    text_filtered: DataFrame
    vector: DataFrame
    vector_filtered: DataFrame


def text_legs(text_index: TextIndex, queries: DataFrame, depth: int = STUDY_K) -> tuple[DataFrame, DataFrame]:
    t = cut_lineage(text_search(text_index, queries, k=depth))
    tf = cut_lineage(text_search(text_index, queries, k=depth, product_filter=quality()))
    return t, tf


def vector_legs(qvecs: DataFrame, products: DataFrame, depth: int = STUDY_K) -> tuple[DataFrame, DataFrame]:
    """Exact vector legs over all products and over those that pass the quality filter.

    ``products`` has ``product_id``, ``pvec``, ``average_rating`` and
    ``review_count``; the filter is applied before the search.
    """
    legs = [cut_lineage(vector_search(qvecs, p.select("product_id", "pvec"), depth)) for p in (products, products.where(quality()))]
    return legs[0], legs[1]


def vector_leg(qvecs: DataFrame, index: DataFrame | AnnIndex | CompressedIndex, allowed: DataFrame | None = None,
               depth: int = STUDY_K) -> DataFrame:
    """Search an index by its own algorithm; with ``allowed`` only those product ids take part."""
    def taking_part(rows: DataFrame) -> DataFrame:
        return rows if allowed is None else rows.join(allowed, "product_id", "left_semi")

    if isinstance(index, AnnIndex):
        return ann_search(qvecs, replace(index, cells=taking_part(index.cells)), depth)
    if isinstance(index, CompressedIndex):
        return compressed_search(qvecs, replace(index, codes=taking_part(index.codes)), depth)
    return vector_search(qvecs, taking_part(index), depth)


def method_runs(legs: Legs, k: int = STUDY_K, alphas=STUDY_ALPHAS) -> DataFrame:
    """All methods as one run table (run_id = method)."""
    def run(df: DataFrame, name) -> DataFrame:
        rid = F.lit(name) if isinstance(name, str) else name
        return df.select(rid.alias("run_id"), "query_id", "product_id", "rank", "score")

    parts = [
        run(legs.text.where(F.col("rank") <= k), "bm25"),
        run(legs.vector.where(F.col("rank") <= k), "vector"),
        run(legs.vector_filtered.where(F.col("rank") <= k), "vector_filtered"),
        run(hybrid_rrf(legs.text, legs.vector, k=k, window=k), "hybrid_rrf"),
        run(hybrid_rrf(legs.text_filtered, legs.vector_filtered, k=k, window=k), "hybrid_rrf_filtered"),
    ]
    grid = alpha_grid(linear_parts(legs.text, legs.vector, window=k), list(alphas), k)
    name = F.concat(F.lit("hybrid_linear_text_"), F.lpad(F.round(F.col("alpha") * 100).cast("int").cast("string"), 3, "0"))
    parts.append(run(grid, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_methods(runs: DataFrame, qrels: DataFrame, judged: DataFrame, methods=METHODS) -> DataFrame:
    """(search_method, ndcg, recall, precision) means over the judged set."""
    pq = per_query_metrics(runs, qrels, judged, ids=list(methods))
    return mean_metrics(pq).select(F.col("run_id").alias("search_method"), F.col("mean_ndcg").alias("ndcg"),
                                   F.col("mean_recall").alias("recall"), F.col("mean_precision").alias("precision"))


def alpha_sweep(text_leg: DataFrame, vector_leg: DataFrame, qrels: DataFrame, judged: DataFrame,
                alphas=STUDY_ALPHAS, k: int = STUDY_K) -> DataFrame:
    """(alpha, mean_ndcg, mean_recall, mean_precision) per text weight."""
    grid = alpha_grid(linear_parts(text_leg, vector_leg, window=k), list(alphas), k)
    runs = grid.select(F.format_string("%.2f", F.col("alpha")).alias("run_id"), "query_id", "product_id", "rank", "score")
    ids = [f"{a:.2f}" for a in alphas]
    pq = per_query_metrics(runs, qrels, judged, ids=ids)
    return mean_metrics(pq).select(F.col("run_id").cast("double").alias("alpha"), "mean_ndcg", "mean_recall",
                                   "mean_precision")


def leaderboard(methods: DataFrame) -> DataFrame:
    """Methods by nDCG, then recall, then name; the first is the winner."""
    order = [F.col("ndcg").desc(), F.col("recall").desc(), F.col("search_method").asc()]
    w = Window.orderBy(*order)  # one row per method
    ranked = methods.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select("position", "search_method", "ndcg", "recall", "precision",
                         (F.col("position") == 1).alias("winner"))


def timed(df: DataFrame) -> tuple[DataFrame, float]:
    """Materialise ``df`` to the checkpoint folder and report the seconds."""
    start = time.perf_counter()
    out = cut_lineage(df)
    return out, time.perf_counter() - start


def timed_methods(text: tuple, text_filtered: tuple, vector: tuple, vector_filtered: tuple, k: int = STUDY_K,
                  alphas=STUDY_ALPHAS) -> dict[str, tuple[DataFrame, float]]:
    """Hits and seconds of each method.

    Each leg comes with its own seconds, as `timed` gives it. A hybrid method
    takes the time of the two legs it reads and of its own fusion.
    """
    def fused(t: tuple, v: tuple, fuse) -> tuple[DataFrame, float]:
        hits, own = timed(fuse(t[0], v[0]))
        return hits, t[1] + v[1] + own

    def by_rank(t: DataFrame, v: DataFrame) -> DataFrame:
        return hybrid_rrf(t, v, k=k, window=k)

    found = {"bm25": text, "vector": vector, "vector_filtered": vector_filtered,
             "hybrid_rrf": fused(text, vector, by_rank),
             "hybrid_rrf_filtered": fused(text_filtered, vector_filtered, by_rank)}
    for a in alphas:
        found[linear_method(a)] = fused(text, vector, lambda t, v, a=a: hybrid_linear(t, v, k=k, alpha=a, window=k))
    return found
