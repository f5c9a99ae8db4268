"""Per-query top-k with the library's tie rule.

Scores are compared rounded to 9 places, then ``product_id`` ascending, so
results do not depend on the summation order of a partition. ``row_number``
with a literal bound lets Catalyst insert a partial ``WindowGroupLimit``
before the shuffle, so no query ever ships more than k rows per map task,
however hot it is.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import cut_lineage, written

# Spark only plans a partial group limit below this bound.
GROUP_LIMIT_MAX = 1000
# Costs computed at once (2 MB), and the most columns among them.
PIECE_COSTS = 1 << 19
PIECE_COLUMNS = 1 << 11
# Share of queries that may have to be searched again by `best_of_shards`.
SEARCHED_AGAIN = 1e-6


def top_k(
    df: DataFrame,
    key,
    k: int,
    score: str = "score",
    ascending: bool = False,
    tie: str = "product_id",
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the best ``k`` rows per ``key`` and number them from 1."""
    key = [key] if isinstance(key, str) else list(key)
    rounded = F.round(F.col(score), 9)
    order = [rounded.asc() if ascending else rounded.desc(), F.col(tie).asc()]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(int(k)))


def top_k_per_row(
    df: DataFrame, key, k_col: str, k_max: int, score: str = "score", ascending: bool = False, tie: str = "product_id"
) -> DataFrame:
    """Top-k where each group carries its own ``k`` in ``k_col``.

    A literal maximum first bounds every group, then the per-row k applies.
    """
    ranked = top_k(df, key, max(1, int(k_max)), score=score, ascending=ascending, tie=tie)
    return ranked.where(F.col("rank") <= F.col(k_col))


def shard_of(shards: int) -> Column:
    """The shard of a ``product_id``: products are dealt by hash."""
    return F.pmod(F.xxhash64("product_id"), F.lit(shards)).cast("int")


def depth_per_shard(k: int, shards: int) -> int:
    """So many rows of a query's best ``k`` hardly ever lie in one of ``shards``; ``k`` itself where less would save little."""
    tail, depth = 0.0, k + 1
    while depth > 1:
        tail += math.comb(k, depth - 1) * (1 / shards) ** (depth - 1) * (1 - 1 / shards) ** (k - depth + 1)
        if tail * shards > SEARCHED_AGAIN:
            break
        depth -= 1
    return depth if 4 * depth <= 3 * k else k


def best_of_shards(search: Callable[[DataFrame, int], DataFrame], queries: DataFrame, k: int, shards: int, qid: str,
                   ascending: bool = False) -> DataFrame:
    """Top-k per query, (qid, rank, product_id, score), of a search that looks at each shard of products by itself.

    ``search(queries, depth)`` gives the best ``depth`` rows of each query and
    shard. Of many shards each has only a few of the best ``k``, so fewer rows
    are asked for. Where all that a shard gave are among the best, it may have
    more: those queries are searched again to the full depth.
    """
    def best(asked: DataFrame, depth: int) -> DataFrame:
        return top_k(search(asked, depth), qid, k, ascending=ascending).select(qid, "rank", "product_id", "score")

    depth = depth_per_shard(k, shards)
    if depth == k:
        return best(queries, k)
    found = written(best(queries, depth))
    open_ids = found.groupBy(qid, shard_of(shards).alias("shard")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= depth)
    open_ids = cut_lineage(open_ids.select(F.col(qid).alias("open_id")).distinct())
    if open_ids.isEmpty():
        return found
    is_open = F.col(qid).eqNullSafe(F.col("open_id"))
    return found.join(open_ids, is_open, "left_anti").unionByName(best(queries.join(open_ids, is_open, "left_semi"), k))


def _billionths(values: np.ndarray) -> np.ndarray:
    """Values in billionths, rounded as ``F.round(..., 9)`` rounds them: halves of the decimal form away from zero."""
    scaled = np.abs(values) * 1e9
    units = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-3):
        units[i] = float(Decimal(repr(float(abs(values[i])))).scaleb(9).quantize(Decimal(1), ROUND_HALF_UP))
    return np.copysign(units, values)


def groups_between(bounds: np.ndarray) -> np.ndarray:
    """The groups of columns that lie between ascending ``bounds``."""
    return np.stack([bounds[:-1], bounds[1:]], axis=1)


def near_best(costs_of, groups: np.ndarray, visits: np.ndarray | None, depths: np.ndarray, slack: np.ndarray,
              below: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers that hold the ``depths[i]`` lowest costs under ``below`` of each row ``i``, and few others.

    ``costs_of(rows, low, high)`` gives single-precision costs of some rows and
    the columns ``low`` to ``high``, wrong by at most ``slack`` of the row. They
    are computed in pieces that fit a core's cache and never stored. Groups
    of columns are pairs of a first column and an end; row ``i`` looks only at groups with
    ``visits[i, g]``, or at all without ``visits``. The lowest costs of strips of
    columns bound the cost that counts; they are looked up while many pass it.
    """
    lowest = np.full((len(depths), int(depths.max(initial=1))), np.inf, np.float32)
    strips_wanted = 1 << (4 * lowest.shape[1] - 1).bit_length()
    limit, highest = np.full(len(depths), np.inf, np.float32), np.nextafter(np.float32(below), np.float32(-np.inf))
    slack = (2 * slack + 2e-9).astype(np.float32)
    everyone = np.arange(len(depths))
    found: list[tuple] = []
    for group in np.argsort(groups[:, 0] - groups[:, 1], kind="stable"):
        looking = everyone if visits is None else np.flatnonzero(visits[:, group])
        for low in range(*groups[group], PIECE_COLUMNS):
            high = min(low + PIECE_COLUMNS, groups[group, 1])
            strips = min(high - low, strips_wanted)
            width, step = (high - low) // strips, max(1, PIECE_COSTS // (high - low))
            for start in range(0, len(looking), step):
                rows = looking[start:start + step]
                costs = costs_of(rows, low, high)
                near = costs <= np.minimum(limit[rows], highest)[:, None]
                if 4 * np.count_nonzero(near) > depths[rows].sum():
                    lows = costs[:, :width * strips].reshape(len(rows), width, strips).min(axis=1)
                    lowest[rows] = np.sort(np.concatenate([lowest[rows], lows], axis=1), axis=1)[:, :lowest.shape[1]]
                    limit[rows] = lowest[rows, depths[rows] - 1] + slack[rows]
                    near = costs <= np.minimum(limit[rows], highest)[:, None]
                at = np.flatnonzero(near)
                if len(at):
                    row, col = np.divmod(at, high - low)
                    found.append((rows[row], col + low, costs.ravel()[at]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rows, cols, costs = (np.concatenate(part) for part in zip(*found))
    kept = costs <= limit[rows]
    return rows[kept], cols[kept]


def first_of_rows(rows: np.ndarray, cols: np.ndarray, costs: np.ndarray, tie: np.ndarray, depths: np.ndarray,
                  keep_ties: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``depths[i]`` lowest of the given costs of each row ``i``, by the order of `top_k`: their rows, columns and costs.

    ``tie`` numbers the columns in the order of their ids. With ``keep_ties``
    all columns that cost as much as a row's last one are kept too.
    """
    units = _billionths(costs)
    order = np.lexsort((tie[cols], units, rows))
    rows, cols, costs, units = rows[order], cols[order], costs[order], units[order]
    starts = np.searchsorted(rows, np.arange(len(depths)))
    kept = np.arange(len(rows)) - starts[rows] < depths[rows]
    if keep_ties and len(rows):
        last = np.minimum(starts + depths, np.append(starts[1:], len(rows))) - 1
        kept |= units <= units[last[rows]]
    return rows[kept], cols[kept], costs[kept]


def first_columns(costs: np.ndarray, tie: np.ndarray, depths: np.ndarray, keep_ties: bool = False,
                  below: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``depths[i]`` lowest costs under ``below`` of each row ``i``, by the order of `top_k`."""
    rows, cols = np.nonzero(costs < below)
    return first_of_rows(rows, cols, costs[rows, cols], tie, depths, keep_ties)[:2]


class CatalogFilter:
    """The catalog filters of many searches, tested on the products of one task.

    Products and searches bring class codes: a search's is `ANY_CLASS` without
    a class. Products have to be sorted by class; ``groups`` and ``visits`` then
    say which searches look at which class or at all products, as `near_best` takes them.
    """

    ANY_CLASS = -1

    def __init__(self, classes: np.ndarray, ratings: np.ndarray, reviews: np.ndarray, asked_class: np.ndarray,
                 min_rating: np.ndarray, min_reviews: np.ndarray):
        present, starts = np.unique(classes, return_index=True)
        self.groups = np.vstack([groups_between(np.append(starts, len(classes))), [0, len(classes)]])
        self.visits = asked_class[:, None] == np.append(present, self.ANY_CLASS)
        self.ratings, self.reviews = ratings, reviews
        self.least = np.stack([np.where(m > 0, m, 0.0) for m in (min_rating, min_reviews)], axis=1)

    @staticmethod
    def order(asked_class: np.ndarray, min_rating: np.ndarray, min_reviews: np.ndarray) -> np.ndarray:
        """An order of the searches in which equal filters are neighbours, so that each is tested once."""
        return np.lexsort((min_reviews, min_rating, asked_class))

    def exclude(self, costs: np.ndarray, rows: np.ndarray, low: int, high: int) -> None:
        """Make the costs of products infinite that a search's rating and review floors rule out."""
        least = self.least[rows]
        starts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]).any(axis=1)))
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            rating, reviews = least[start]
            if rating > 0 or reviews > 0:
                ok = np.ones(high - low, bool)
                if rating > 0:
                    ok &= self.ratings[low:high] >= rating
                if reviews > 0:
                    ok &= self.reviews[low:high] >= reviews
                costs[start:end] += np.where(ok, np.float32(0), np.float32(np.inf))


def id_order(ids: np.ndarray) -> np.ndarray:
    """The place of each id among all, in ascending order."""
    places = np.empty(len(ids), dtype=np.int64)
    places[np.argsort(ids.astype(str), kind="stable")] = np.arange(len(ids))
    return places


def global_positions(df: DataFrame, order, position_col: str = "position") -> DataFrame:
    """Number all rows 1.. in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted, written to the checkpoint
    folder so partition ids stay fixed, then each row's position is its
    partition's offset (from per-partition counts, one number per partition)
    plus its position inside the partition.
    """
    order = list(order)
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted_df.groupBy("_part").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[int(row["_part"])] = running
        running += int(row["count"])
    offset_map = F.create_map(*[x for kv in offsets.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    if offset_map is None:
        return sorted_df.withColumn(position_col, F.lit(0).cast("bigint")).drop("_part").limit(0)
    return sorted_df.withColumn(position_col, (offset_map[F.col("_part")] + local).cast("int")).drop("_part")
