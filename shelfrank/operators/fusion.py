"""Hybrid fusion of a lexical and a vector ranking.

Both legs arrive already cut to a window per query, so a fused group never
holds more than two windows of rows. Fusion is a union and a grouped sum,
never a full outer join: each leg contributes its own term and a product
missing from a leg simply adds nothing.

* Reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009): the score of
  a product is the sum over legs of 1 / (c + rank), ranks from 1.
* Linear blend: alpha * text part + (1 - alpha) * (1 - distance / 2), where
  the text part is the BM25 score divided by the query's best BM25 score
  (or the raw BM25 score when ``scale_text`` is off).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.ranking import top_k, top_k_per_row

RRF_WINDOW = 20
RRF_CONSTANT = 60
DEFAULT_ALPHA = 0.65


def check_alpha(alpha: float) -> float:
    """Alpha weights the text leg and must lie in [0, 1]."""
    a = float(alpha)
    if not 0.0 <= a <= 1.0:
        raise ValueError(f"alpha must be between 0 and 1, got {alpha}")
    return a


def rrf_scores(text_hits: DataFrame, vector_hits: DataFrame, qid: str = "query_id", window: int = RRF_WINDOW,
               constant: int = RRF_CONSTANT) -> DataFrame:
    """Fused (qid, product_id, score) of two ranked legs cut at ``window``."""
    legs = text_hits.where(F.col("rank") <= window).select(qid, "product_id", "rank").unionByName(
        vector_hits.where(F.col("rank") <= window).select(qid, "product_id", "rank")
    )
    return legs.groupBy(qid, "product_id").agg(
        F.sum(F.lit(1.0) / (F.lit(float(constant)) + F.col("rank"))).alias("score")
    )


def hybrid_rrf(text_hits: DataFrame, vector_hits: DataFrame, k: int = 10, qid: str = "query_id",
               window: int = RRF_WINDOW, constant: int = RRF_CONSTANT) -> DataFrame:
    scores = rrf_scores(text_hits, vector_hits, qid, window, constant)
    return top_k(scores, qid, k).select(qid, "rank", "product_id", "score")


def linear_parts(text_hits: DataFrame, vector_hits: DataFrame, qid: str = "query_id", window: int = RRF_WINDOW,
                 scale_text: bool = True) -> DataFrame:
    """(qid, product_id, text_part, vector_part) per leg row, not yet summed."""
    t = text_hits.where(F.col("rank") <= window)
    if scale_text:
        best = F.max("score").over(Window.partitionBy(qid))
        text_part = F.col("score") / best
    else:
        text_part = F.col("score")
    t = t.select(qid, "product_id", text_part.alias("text_part"), F.lit(0.0).alias("vector_part"))
    v = vector_hits.where(F.col("rank") <= window).select(
        qid, "product_id", F.lit(0.0).alias("text_part"), (F.lit(1.0) - F.col("score") / 2.0).alias("vector_part")
    )
    return t.unionByName(v)


def linear_scores(parts: DataFrame, alpha: float, qid: str = "query_id") -> DataFrame:
    a = check_alpha(alpha)
    return parts.groupBy(qid, "product_id").agg(
        (F.lit(a) * F.sum("text_part") + F.lit(1.0 - a) * F.sum("vector_part")).alias("score")
    )


def hybrid_linear(text_hits: DataFrame, vector_hits: DataFrame, k: int = 10, alpha: float = DEFAULT_ALPHA,
                  qid: str = "query_id", window: int = RRF_WINDOW, scale_text: bool = True) -> DataFrame:
    parts = linear_parts(text_hits, vector_hits, qid, window, scale_text)
    return top_k(linear_scores(parts, alpha, qid), qid, k).select(qid, "rank", "product_id", "score")


def alpha_grid(parts: DataFrame, alphas: list[float], k: int, qid: str = "query_id") -> DataFrame:
    """Linear fusion at several alphas in one pass over the legs.

    The legs are summed once per (qid, product); each alpha is then a cheap
    projection of the two sums, exploded into rows keyed by alpha.
    """
    sums = parts.groupBy(qid, "product_id").agg(F.sum("text_part").alias("t"), F.sum("vector_part").alias("v"))
    weights = F.array(*[F.lit(check_alpha(a)) for a in alphas])
    exploded = sums.select(qid, "product_id", "t", "v", F.explode(weights).alias("alpha"))
    scored = exploded.withColumn("score", F.col("alpha") * F.col("t") + (F.lit(1.0) - F.col("alpha")) * F.col("v"))
    return top_k(scored, ["alpha", qid], k).select("alpha", qid, "rank", "product_id", "score")


def hybrid_rrf_per_row_k(text_hits: DataFrame, vector_hits: DataFrame, ks: DataFrame, k_max: int, qid: str,
                         window: int = RRF_WINDOW, constant: int = RRF_CONSTANT) -> DataFrame:
    scores = rrf_scores(text_hits, vector_hits, qid, window, constant).join(ks, qid)
    return top_k_per_row(scores, qid, "k", k_max).select(qid, "rank", "product_id", "score")
