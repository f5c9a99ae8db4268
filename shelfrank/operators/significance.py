"""Whether the difference between two runs could be chance: a paired permutation test.

If two runs were equally good, a query's two scores could as well be swapped.
The p-value is the share of all ways to swap or not whose mean difference lies
at least as far from 0 as the one observed. A few differing queries allow every
way to be tried; for more, a fixed set of random ways stands for all.

Which ways swap a query depends on the query's id alone. So every task sums up
its own queries for all ways, and the sums are added: no task sees all queries,
and the result is the same however the rows are divided.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shelfrank.session import cut_lineage, ship_package

#: Scores this close count as equal.
SAME_SCORE = 1e-9
#: Mean differences this close count as equal.
SAME_DELTA = 1e-12
#: With at most this many differing queries, all ways are tried.
EXACT_QUERIES = 16
#: Random ways beyond that: the error of a p-value has a standard deviation of at most 0.002.
SAMPLES, SLICES = 1 << 16, 16


@lru_cache(maxsize=16)
def _signs(query_id: str) -> np.ndarray:
    """-1 where a way swaps the query, else 1."""
    seed = [crc32(query_id.encode()), len(query_id)]
    return np.unpackbits(np.frombuffer(np.random.default_rng(seed).bytes(SAMPLES // 8), np.uint8)) * 2.0 - 1


def _sums_of_ways(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[tuple[str, str], np.ndarray] = defaultdict(lambda: np.zeros(SAMPLES))
    for batch in batches:
        for a, b, query_id, diff in zip(batch["run_a"], batch["run_b"], batch["query_id"], batch["diff"], strict=True):
            sums[a, b] += diff * _signs(query_id)
    for (a, b), own in sums.items():
        yield pd.DataFrame({"run_a": a, "run_b": b, "slice": range(SLICES), "sums": list(own.reshape(SLICES, -1))})


def _far_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """How many ways of a slice lie as far from 0 as the observed sum."""
    far = np.abs(np.sum(rows["sums"].tolist(), axis=0)) >= rows["least"].iloc[0]
    return pd.DataFrame({"run_a": rows["run_a"].iloc[:1], "run_b": rows["run_b"].iloc[:1], "far": far.sum()})


@F.pandas_udf(DoubleType())
def _exact_share(diffs: pd.Series, least: pd.Series) -> pd.Series:
    """The share over every way to swap a few differences."""
    out = []
    for own, limit in zip(diffs, least, strict=True):
        sums = np.zeros(1)
        for diff in np.sort(own):
            sums = np.concatenate((sums + diff, sums - diff))
        out.append(float(np.mean(np.abs(sums) >= limit)))
    return pd.Series(out)


def run_significance(per_query: DataFrame) -> DataFrame:
    """``run_a, run_b, delta, differing, p_value`` for every two runs of ``per_query(run_id, query_id, ndcg)``.

    ``delta`` is the mean of the second run minus that of the first, and
    ``differing`` counts the queries whose scores differ. Runs that don't
    differ have a p-value of 1.
    """
    ship_package(per_query.sparkSession)
    scores = cut_lineage(per_query.select("query_id", "run_id", "ndcg"))
    first, second = (scores.select("query_id", F.col("run_id").alias(run), F.col("ndcg").alias(value)) for run, value in (("run_a", "a"), ("run_b", "b")))
    pairs = cut_lineage(first.join(second, "query_id").where("run_a < run_b").select("query_id", "run_a", "run_b", (F.col("b") - F.col("a")).alias("diff")))
    differs = F.abs("diff") > SAME_SCORE
    # Sums as far from 0 as this are as far as the observed one.
    least = F.abs(F.sum(F.when(differs, F.col("diff")).otherwise(0.0))) - SAME_DELTA * F.count(F.lit(1))
    summary = cut_lineage(pairs.groupBy("run_a", "run_b").agg(F.avg("diff").alias("delta"), F.count_if(differs).alias("differing"), least.alias("least")))

    differing = pairs.where(differs).join(F.broadcast(summary.select("run_a", "run_b", "differing", "least")), ["run_a", "run_b"])
    few = differing.where(F.col("differing") <= EXACT_QUERIES).groupBy("run_a", "run_b", "least").agg(F.collect_list("diff").alias("diffs"))
    exact = few.select("run_a", "run_b", _exact_share("diffs", "least").alias("p_value"))
    many = differing.where(F.col("differing") > EXACT_QUERIES).select("run_a", "run_b", "query_id", "diff")
    sums = many.mapInPandas(_sums_of_ways, "run_a string, run_b string, slice int, sums array<double>")
    far = sums.join(F.broadcast(summary.select("run_a", "run_b", "least")), ["run_a", "run_b"]).groupBy("run_a", "run_b", "slice").applyInPandas(
        _far_sums, "run_a string, run_b string, far long")
    sampled = far.groupBy("run_a", "run_b").agg((F.sum("far") / SAMPLES).alias("p_value"))
    return summary.join(exact.unionByName(sampled), ["run_a", "run_b"], "left").select(
        "run_a", "run_b", "delta", "differing", F.coalesce("p_value", F.lit(1.0)).alias("p_value"))
