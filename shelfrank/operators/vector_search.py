"""Nearest-neighbour search as a blocked matrix product.

Exact search scores every (query, product) pair, so the work is inherently
queries x products. It is spread as a grid: products are hashed into
``shards`` and queries into ``blocks``; each product row is copied to every
block and each query row to every shard, and one ``cogroup`` task per
(block, shard) cell multiplies the two matrices with numpy and keeps only its
local best rows per query: k, or fewer where many shards share the best k (see
`best_of_shards`). A final window keeps the global top k. Nothing but those rows
leaves a task, no cell exceeds the configured number of products or queries, and a
lost executor just recomputes its cells.

The same kernel serves the inverted-file approximate search and the search
over 8-bit codes (the kernel decodes product vectors before scoring). For the
former, whole cells are packed into the shards: a query is copied once to each
shard that holds a cell it probes, and scored against the products of those
cells only.

Scores are cosine distances 1 - cos(q, p) in double precision; lower is
better, and ties go by distance rounded to 9 places, then product_id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfrank.functions.vectors import is_zero_vector
from shelfrank.operators.ranking import (
    CatalogFilter, best_of_shards, first_of_rows, groups_between, id_order, near_best, shard_of, top_k, top_k_per_row,
)
from shelfrank.session import default_parallelism, ship_package

# Upper bounds on one grid cell: products and queries held in a task.
MAX_CELL_PRODUCTS = 50_000
MAX_CELL_QUERIES = 100_000
# Queries whose best pairs are held at once inside a cell, and pairs measured at once.
QUERIES_AT_ONCE = 8_192
PAIRS_AT_ONCE = 50_000
# Below this many products per shard, more shards add no useful parallelism.
MIN_SHARD_PRODUCTS = 500


@dataclass
class Decoder:
    """Turns stored 8-bit codes back into vectors inside the kernel."""

    centre: np.ndarray

    def decode(self, pdf: pd.DataFrame) -> np.ndarray:
        codes = np.stack(pdf["codes"].to_numpy()).astype(np.float64)
        lo = pdf["lo"].to_numpy(dtype=np.float64)[:, None]
        hi = pdf["hi"].to_numpy(dtype=np.float64)[:, None]
        return self.centre[None, :] + lo + (codes + 128.0) / 255.0 * (hi - lo)


def grid_size(n_queries: int, n_products: int, parallelism: int) -> tuple[int, int]:
    """(blocks, shards) so that each cell stays under the per-cell bounds."""
    shards = max(1, math.ceil(n_products / MAX_CELL_PRODUCTS))
    shards = max(shards, min(parallelism, max(1, n_products // MIN_SHARD_PRODUCTS)))
    if shards > parallelism:  # no core idles while others do the last cells
        shards = math.ceil(shards / parallelism) * parallelism
    blocks = max(1, math.ceil(n_queries / MAX_CELL_QUERIES))
    return blocks, shards


def task_keys(spark: SparkSession, cells: int) -> list[int]:
    """A number for each of the ``cells``; rows dealt by these numbers to so many tasks meet no other cell's.

    Dealt by hash, two cells may fall to one task while another has none. So
    more numbers are dealt than needed, and one is taken of each task.
    """
    if cells == 1:
        return [0]
    numbers = spark.range(cells * (cells.bit_length() + 10)).repartition(cells, "id").select("id", F.spark_partition_id().alias("task"))
    found = [r["id"] for r in numbers.groupBy("task").agg(F.min("id").alias("id")).orderBy("id").limit(cells).collect()]
    return found + sorted(set(range(2 * cells)) - set(found))[:cells - len(found)]


def cell_pairs(queries: DataFrame, products: DataFrame, blocks: int, shards: int) -> PandasCogroupedOps:
    """Queries and products with the same ``block`` and ``shard``, a task for each cell."""
    keys = F.array(*[F.lit(n).cast("bigint") for n in task_keys(queries.sparkSession, blocks * shards)])
    sides = [rows.withColumn("task_key", keys[F.col("block") * shards + F.col("shard")]).drop("block", "shard")
             .repartition(blocks * shards, "task_key").groupBy("task_key") for rows in (queries, products)]
    return sides[0].cogroup(sides[1])


def _unit(vectors) -> np.ndarray:
    """Vectors as rows of length 1; zero vectors stay."""
    mat = np.stack(vectors.to_numpy()).astype(np.float64) if isinstance(vectors, pd.Series) else vectors
    length = np.linalg.norm(mat, axis=1)
    return mat / np.where(length > 0, length, 1.0)[:, None]


def _make_kernel(k: int | str, qid: str, filtered: bool, decoder: Decoder | None, cell_col: str | None = None,
                 probe_col: str | None = None, keep_ties: bool = False):
    """The best products of each query among those of one task.

    Single-precision distances tell which few pairs can count; only those are
    measured in double precision. With filters, a query looks only at products
    of its class; with cells, only at those of the cells it probes.
    """
    def kernel(qdf: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({qid: pd.Series([], dtype=object), "product_id": pd.Series([], dtype=object),
                              "score": pd.Series([], dtype=np.float64)})
        if len(qdf) == 0 or len(pdf) == 0:
            return empty
        groups, rules = np.array([[0, len(pdf)]]), None
        if filtered:
            classes = pd.Index(pdf["class_key"].dropna().unique())
            p_class = np.where(pdf["class_key"].isna(), -3, classes.get_indexer(pdf["class_key"]))
            asked = classes.get_indexer(qdf["f_class"])
            asked = np.where(qdf["f_class"].isna(), CatalogFilter.ANY_CLASS, np.where(asked < 0, -2, asked))
            floors = [qdf[c].to_numpy(dtype=np.float64) for c in ("f_min_rating", "f_min_reviews")]
            by_filter, by_class = CatalogFilter.order(asked, *floors), np.argsort(p_class, kind="stable")
            qdf, pdf = qdf.iloc[by_filter], pdf.iloc[by_class]
            rules = CatalogFilter(p_class[by_class], pdf["average_rating"].to_numpy(dtype=np.float64), pdf["review_count"].to_numpy(dtype=np.float64),
                                  asked[by_filter], *[f[by_filter] for f in floors])
            groups = rules.groups
        elif cell_col is not None:
            pdf = pdf.sort_values(cell_col, kind="stable")
            cells, starts = np.unique(pdf[cell_col].to_numpy(), return_index=True)
            groups = groups_between(np.append(starts, len(pdf)))
        pmat = _unit(pdf["pvec"] if decoder is None else decoder.decode(pdf))
        qmat = _unit(qdf["qvec"])
        p_short, q_short = pmat.astype(np.float32), -qmat.astype(np.float32)
        pids, qids = pdf["product_id"].to_numpy(dtype=object), qdf[qid].to_numpy(dtype=object)
        tie = id_order(pids)
        depths = qdf[k].to_numpy() if isinstance(k, str) else np.full(len(qids), k)
        # The largest rounding error of a single-precision product of unit vectors.
        slack = (pmat.shape[1] + 4) * 2.0 ** -23
        parts = []
        for s in range(0, len(qids), QUERIES_AT_ONCE):
            e = min(len(qids), s + QUERIES_AT_ONCE)
            if rules is not None:
                visits = rules.visits[s:e]
            elif cell_col is not None:
                visits = np.stack([_members(cells, probes) for probes in qdf[probe_col].iloc[s:e]])
            else:
                visits = None

            def costs_of(rows: np.ndarray, low: int, high: int) -> np.ndarray:
                costs = q_short[rows + s] @ p_short[low:high].T
                if rules is not None:
                    rules.exclude(costs, rows + s, low, high)
                return costs

            rows, cols = near_best(costs_of, groups, visits, depths[s:e], np.full(e - s, slack))
            costs = np.concatenate([np.empty(0), *[
                1.0 - np.einsum("ij,ij->i", qmat[rows[i:i + PAIRS_AT_ONCE] + s], pmat[cols[i:i + PAIRS_AT_ONCE]])
                for i in range(0, len(rows), PAIRS_AT_ONCE)]])
            rows, cols, costs = first_of_rows(rows, cols, costs, tie, depths[s:e], keep_ties)
            if len(rows):
                parts.append(pd.DataFrame({qid: qids[rows + s], "product_id": pids[cols], "score": costs}))
        return pd.concat(parts, ignore_index=True) if parts else empty

    return kernel


def _members(cells: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Which of the ascending ``cells`` are among the ``probes``."""
    known = np.zeros(max(int(cells[-1]), int(np.max(probes, initial=0))) + 1, bool)
    known[probes] = True
    return known[cells]


def usable_products(products: DataFrame, vec_col: str = "embedding") -> DataFrame:
    """Products with a non-null, non-zero vector."""
    return products.where(F.col(vec_col).isNotNull() & ~is_zero_vector(F.col(vec_col)))


def knn_candidates(
    queries: DataFrame,
    products: DataFrame,
    k: int | str,
    qid: str = "query_id",
    qid_type: str = "string",
    filtered: bool = False,
    decoder: Decoder | None = None,
    cell_col: str | None = None,
    probe_col: str | None = None,
    keep_ties: bool = False,
) -> DataFrame:
    """Local top-k rows of every grid cell: (qid, product_id, score).

    ``queries`` has ``qid`` and ``qvec``; ``products`` has ``product_id`` and
    ``pvec`` (or ``codes``, ``lo``, ``hi`` with a decoder). With ``filtered``
    both sides carry the catalog-filter columns. With ``cell_col`` products
    carry their cell and queries a ``probe_col`` array of cells to visit. ``k``
    may name a column that holds each query's own. With ``keep_ties`` a cell
    also gives all products as near as its k-th.
    """
    spark = queries.sparkSession
    ship_package(spark)
    n_q = queries.count()
    n_p = products.count()
    if n_q == 0 or n_p == 0:
        return spark.createDataFrame([], f"{qid} {qid_type}, product_id string, score double")
    blocks, shards = grid_size(n_q, n_p, default_parallelism(spark))
    if cell_col is None:
        p_keyed = products.withColumn("shard", shard_of(shards))
        visited = F.sequence(F.lit(0), F.lit(shards - 1))
    else:
        # A cell too large for one task is dealt in parts; a query visits all of them.
        largest = products.groupBy(cell_col).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        parts = math.ceil(largest / MAX_CELL_PRODUCTS)

        def shard_of_cell(cell: Column, part: Column) -> Column:
            return F.pmod(cell.cast("int") + part * F.lit(7919), F.lit(shards)).cast("int")

        p_keyed = products.withColumn("shard", shard_of_cell(F.col(cell_col), F.pmod(F.xxhash64("product_id"), F.lit(parts))))
        visited = F.array_distinct(F.flatten(F.transform(F.col(probe_col), lambda c: F.transform(
            F.sequence(F.lit(0), F.lit(parts - 1)), lambda part: shard_of_cell(c, part)))))
    p_keyed = p_keyed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    q_keyed = queries.withColumn("block", F.pmod(F.xxhash64(F.col(qid).cast("string")), F.lit(blocks)).cast("int"))
    q_keyed = q_keyed.withColumn("shard", F.explode(visited))
    kernel = _make_kernel(k, qid, filtered, decoder, cell_col, probe_col, keep_ties)
    schema = f"{qid} {qid_type}, product_id string, score double"
    return cell_pairs(q_keyed, p_keyed, blocks, shards).applyInPandas(kernel, schema)


def vector_search(
    queries: DataFrame,
    products: DataFrame,
    k: int = 10,
    qid: str = "query_id",
    qid_type: str = "string",
    filtered: bool = False,
    decoder: Decoder | None = None,
    cell_col: str | None = None,
    probe_col: str | None = None,
) -> DataFrame:
    """Top-k nearest products per query: (qid, rank, product_id, score)."""
    def search(asked: DataFrame, depth: int) -> DataFrame:
        return knn_candidates(asked, products, depth, qid, qid_type, filtered, decoder, cell_col, probe_col)

    if cell_col is not None:  # near products share a cell, and so a shard
        return top_k(search(queries, k), qid, k, ascending=True).select(qid, "rank", "product_id", "score")
    shards = grid_size(1, products.count(), default_parallelism(queries.sparkSession))[1]
    return best_of_shards(search, queries, k, shards, qid, ascending=True)


def vector_search_per_row_k(
    queries: DataFrame, products: DataFrame, k_max: int, qid: str, qid_type: str, filtered: bool = True
) -> DataFrame:
    """Vector search where each query row carries its own ``k``."""
    cands = knn_candidates(queries, products, "k", qid, qid_type, filtered)
    cands = cands.join(queries.select(qid, "k"), qid)
    return top_k_per_row(cands, qid, "k", k_max, ascending=True).select(qid, "rank", "product_id", "score")


def product_side(index: DataFrame, vec_col: str = "embedding", with_filters: bool = False) -> DataFrame:
    """Index rows shaped for the kernel."""
    cols: list[Column] = [F.col("product_id"), F.col(vec_col).alias("pvec")]
    if with_filters:
        from shelfrank.functions.text import utrim

        cols += [
            F.lower(utrim(F.coalesce(F.col("product_class"), F.lit("")))).alias("class_key"),
            F.col("average_rating").cast("double").alias("average_rating"),
            F.col("review_count").cast("bigint").alias("review_count"),
        ]
    return usable_products(index.select(*cols), "pvec")
