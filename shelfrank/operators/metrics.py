"""Ranking metrics against graded judgments: nDCG, recall and precision.

* nDCG at k uses linear gain: grade / log2(position + 1). The ideal ranking
  is every judged grade of the query (products missing from the catalog
  included), best first; nDCG is 0 when the ideal is 0.
* Recall at k is found / min(relevant, k), relevant meaning grade above 0;
  0 when the query has no relevant judgment.
* Precision at k is found / k, with k fixed even for short rankings.

Positions come from the ranking's ``rank`` with ``product_id`` breaking ties,
gaps ignored, exact repeated rows collapsed. Only the first ``MAX_DEPTH``
positions of a ranking are ever needed, so the position window is bounded per
map task. The ideal DCG comes from per-(query, grade) counts, an aggregate
that combines map-side however many judgments a hot query holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NDCG_K = 10
RECALL_K = 25
PRECISION_K = 25
MAX_DEPTH = 25


def positions(runs: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
    """(run_id, query_id, product_id, pos) for the first ``depth`` positions."""
    distinct = runs.select("run_id", "query_id", "product_id", "rank", "score").distinct()
    w = Window.partitionBy("run_id", "query_id").orderBy(F.col("rank").asc(), F.col("product_id").asc())
    ranked = distinct.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(int(depth)))
    return ranked.select("run_id", "query_id", "product_id", "pos")


def _gain_sum(start, stop):
    """Sum of 1 / log2(i + 1) for i in (start, stop]; 0 when empty."""
    seq = F.sequence(start + 1, F.greatest(stop, start + 1))
    total = F.aggregate(seq, F.lit(0.0), lambda s, i: s + F.lit(1.0) / F.log2(i.cast("double") + 1.0))
    return F.when(stop > start, total).otherwise(F.lit(0.0))


def ideal_dcg(qrels: DataFrame, k: int = NDCG_K) -> DataFrame:
    """(query_id, ideal, relevant) from deduplicated judgments.

    Grades are counted per (query, grade); the sorted counts are walked with
    a running position, so the work per query is its number of distinct
    grades, not its number of judgments.
    """
    counts = qrels.groupBy("query_id", "grade").agg(F.count(F.lit(1)).alias("c"))
    per_query = counts.groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("grade"), F.col("c"))), asc=False).alias("gc"),
        F.sum(F.when(F.col("grade") > 0, F.col("c")).otherwise(0)).alias("relevant"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("pos"), F.lit(0.0).alias("dcg"))

    def step(acc, x):
        lo = acc["pos"]
        hi = F.least(acc["pos"] + x["c"], F.lit(int(k)).cast("bigint"))
        add = x["grade"].cast("double") * _gain_sum(lo, hi)
        return F.struct((acc["pos"] + x["c"]).alias("pos"), (acc["dcg"] + F.when(lo < k, add).otherwise(0.0)).alias("dcg"))

    ideal = F.aggregate(F.col("gc"), start, step, lambda acc: acc["dcg"])
    return per_query.select("query_id", ideal.alias("ideal"), F.col("relevant").cast("bigint").alias("relevant"))


def graded_positions(runs: DataFrame, qrels: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
    """Positions with the grade of their product (0 when unjudged)."""
    pos = positions(runs, depth)
    g = qrels.select("query_id", "product_id", "grade")
    return pos.join(g, ["query_id", "product_id"], "left").withColumn("grade", F.coalesce(F.col("grade"), F.lit(0)))


def ranking_metrics(runs: DataFrame, qrels: DataFrame, ndcg_k: int = NDCG_K, recall_k: int = RECALL_K,
                    precision_k: int = PRECISION_K) -> DataFrame:
    """(run_id, query_id, ndcg, recall, precision, hits) per submitted ranking."""
    depth = max(ndcg_k, recall_k, precision_k)
    gp = graded_positions(runs, qrels, depth)
    gain = F.col("grade").cast("double") / F.log2(F.col("pos").cast("double") + 1.0)
    per = gp.groupBy("run_id", "query_id").agg(
        F.sum(F.when(F.col("pos") <= ndcg_k, gain).otherwise(0.0)).alias("dcg"),
        F.count_if((F.col("pos") <= recall_k) & (F.col("grade") > 0)).alias("found_r"),
        F.count_if((F.col("pos") <= precision_k) & (F.col("grade") > 0)).alias("found_p"),
        F.count_if(F.col("pos") <= depth).cast("int").alias("hits"),
    )
    ideal = ideal_dcg(qrels, ndcg_k)
    joined = per.join(ideal, "query_id", "left")
    ndcg = F.when(F.coalesce(F.col("ideal"), F.lit(0.0)) > 0, F.col("dcg") / F.col("ideal")).otherwise(0.0)
    rel = F.coalesce(F.col("relevant"), F.lit(0))
    recall = F.when(rel > 0, F.col("found_r") / F.least(rel, F.lit(recall_k))).otherwise(0.0)
    precision = F.col("found_p") / F.lit(float(precision_k))
    return joined.select(
        "run_id", "query_id", ndcg.alias("ndcg"), recall.cast("double").alias("recall"),
        precision.cast("double").alias("precision"), "hits",
    )


def judged_at_k(runs: DataFrame, qrels: DataFrame, k: int = NDCG_K) -> DataFrame:
    """(run_id, query_id, judged, hits): share of the first ``k`` positions judged.

    A low share means unjudged products fill the ranking, so its nDCG (which
    counts them as irrelevant) understates it. The denominator is ``k`` even
    for shorter rankings, like precision.
    """
    pos = positions(runs, k)
    judged = qrels.select("query_id", "product_id").distinct().withColumn("j", F.lit(1))
    per = pos.join(judged, ["query_id", "product_id"], "left").groupBy("run_id", "query_id").agg(
        (F.count("j") / F.lit(float(k))).alias("judged"), F.count(F.lit(1)).cast("int").alias("hits"))
    return per.select("run_id", "query_id", "judged", "hits")


def judgment_pool(runs: DataFrame, qrels: DataFrame, queries: DataFrame, products: DataFrame, k: int = NDCG_K) -> DataFrame:
    """Products without a judgment among the first ``k`` of any run: what judges should see next.

    Only pairs of a known query (``query_id, query``) and a known product
    (``product_id, product_name``) can be judged; others are left out. Counts
    the runs that rank a pair so high, and gives its best position.
    """
    pairs = positions(runs, k).groupBy("query_id", "product_id").agg(
        F.count_distinct("run_id").alias("runs"), F.min("pos").cast("int").alias("best_position"))
    unjudged = pairs.join(qrels.select("query_id", "product_id"), ["query_id", "product_id"], "left_anti")
    return unjudged.join(queries, "query_id").join(products, "product_id").select(
        "query_id", "product_id", "query", "product_name", "runs", "best_position")


def per_query_metrics(runs: DataFrame, qrels: DataFrame, queries: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Every (run, prepared query) pair; a query a run did not answer scores 0.

    The result holds every pair by definition, so the two id columns are
    paired as they are; nothing is gathered on the way. ``ids`` names the runs
    of a study, where one without any hit still counts.
    """
    qids = queries.select("query_id").distinct()
    if ids is None:
        grid = runs.select("run_id").distinct().join(qids)
    else:
        grid = qids.select(F.explode(F.lit(ids)).alias("run_id"), "query_id")
    scored = ranking_metrics(runs.join(qids, "query_id", "left_semi"), qrels)
    out = grid.join(scored, ["run_id", "query_id"], "left")
    return out.select(
        "run_id", "query_id",
        F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("hits", F.lit(0)).cast("int").alias("hits"),
    )


def mean_metrics(per_query: DataFrame, key: str = "run_id") -> DataFrame:
    """Means over all queries of each run (unanswered ones count as 0)."""
    return per_query.groupBy(key).agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("ndcg").alias("mean_ndcg"),
        F.avg("recall").alias("mean_recall"),
        F.avg("precision").alias("mean_precision"),
    )


def hits_as_run(hits: DataFrame, run_id, qid: str = "query_id") -> DataFrame:
    """Search hits shaped as a submitted run."""
    rid = run_id if not isinstance(run_id, str) else F.lit(run_id)
    return hits.select(rid.alias("run_id"), F.col(qid).alias("query_id"), "product_id", "rank", "score")


def compare_runs(per_query: DataFrame, baseline: str, candidate: str, threshold: float = 0.02) -> tuple[DataFrame, DataFrame]:
    """(summary row, per-query differences) of nDCG between two runs."""
    b = per_query.where(F.col("run_id") == baseline).select("query_id", F.col("ndcg").alias("ndcg_baseline"))
    c = per_query.where(F.col("run_id") == candidate).select("query_id", F.col("ndcg").alias("ndcg_candidate"))
    diffs = b.join(c, "query_id", "full").select(
        "query_id",
        F.coalesce("ndcg_baseline", F.lit(0.0)).alias("ndcg_baseline"),
        F.coalesce("ndcg_candidate", F.lit(0.0)).alias("ndcg_candidate"),
    ).withColumn("delta", F.col("ndcg_candidate") - F.col("ndcg_baseline"))
    agg = diffs.agg(
        F.avg("ndcg_baseline").alias("mean_baseline"),
        F.avg("ndcg_candidate").alias("mean_candidate"),
        F.count_if(F.col("delta") >= threshold).alias("improved"),
        F.count_if(F.col("delta") <= -threshold).alias("worsened"),
    )
    delta = F.col("mean_candidate") - F.col("mean_baseline")
    verdict = F.when(F.abs(F.col("delta")) < threshold, "noise").when(F.col("delta") > 0, "better").otherwise("worse")
    summary = agg.select(
        F.lit(baseline).alias("baseline"), F.lit(candidate).alias("candidate"),
        F.coalesce("mean_baseline", F.lit(0.0)).alias("mean_baseline"),
        F.coalesce("mean_candidate", F.lit(0.0)).alias("mean_candidate"),
        F.coalesce(delta, F.lit(0.0)).alias("delta"),
        "improved", "worsened",
    ).withColumn("verdict", verdict).select(
        "baseline", "candidate", "mean_baseline", "mean_candidate", "delta", "verdict",
        F.col("improved").cast("bigint").alias("improved"), F.col("worsened").cast("bigint").alias("worsened"),
    )
    return summary, diffs
