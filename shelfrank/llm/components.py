"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates large-star and small-star steps, which link every neighbour of
    a node to the smallest one it knows, until each component is a star. A
    step is two aggregations with map-side combining and two joins, so a node
    with very many neighbours is split like any skewed join key. Self-loops
    are ignored; a node without other neighbours is absent.
    """
    a, b = F.col("a"), F.col("b")
    links = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy(a.alias("at")).agg(F.min("b").alias("low")).select("at", F.least("low", "at").alias("low"))
        large = both.join(least, a == F.col("at")).where(b > a).select(b.alias("a"), F.col("low").alias("b"))
        large = large.where(a != b).distinct()
        least = large.groupBy(a.alias("at")).agg(F.min("b").alias("low"))
        small = large.join(least, a == F.col("at")).where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = cut_lineage(small.unionByName(least.select(F.col("at").alias("a"), F.col("low").alias("b"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    tops = links.select(b.alias("node"), b.alias("component")).distinct()
    return links.select(a.alias("node"), b.alias("component")).unionByName(tops)


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return int(row["n"]), int(row["x"] or 0)
