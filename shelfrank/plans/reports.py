"""Catalog facets and served-latency reports.

Exact percentiles at scale: one group (strategy, index) may hold a third of
a huge log, so its values are never gathered into one task. A first
aggregate finds, per group, approximate percentiles bracketing each target
rank (``percentile_approx`` guarantees a rank error of at most n / accuracy);
a second counts the values below each bracket; only the values inside the
bracket, about 2 n / accuracy of them, are then sorted to read the exact
order statistics, interpolated linearly between closest ranks. The bracket
is wide enough only when a group holds at least ``accuracy`` values, so
smaller groups (bounded by ``SMALL_GROUP`` values) take Spark's exact
``percentile`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import utrim
from shelfrank.session import broadcast_if_small

PERCENTILES = (0.5, 0.95, 0.99)
# Sketch accuracy: a bracket holds about 2 * n / ACCURACY values.
ACCURACY = 10_000
# Groups up to this many values are sorted whole in one task.
SMALL_GROUP = 100_000
FACET_LIMIT = 25


def facets(index: DataFrame, limit: int = FACET_LIMIT) -> DataFrame:
    """(position, class, count, avg_rating) for the largest classes."""
    grouped = index.where(F.col("product_class") != "").groupBy("product_class").agg(
        F.count(F.lit(1)).alias("count"), F.avg(F.coalesce("average_rating", F.lit(0.0))).alias("avg_rating"))
    order = [F.col("count").desc(), F.col("product_class").asc()]
    top = grouped.orderBy(*order).limit(int(limit))
    w = Window.orderBy(*order)  # at most ``limit`` rows
    return top.select(F.row_number().over(w).cast("int").alias("position"), F.col("product_class").alias("class"),
                      "count", "avg_rating")


def exact_percentiles(values: DataFrame, keys: list[str], value: str, ps=PERCENTILES,
                      accuracy: int = ACCURACY, small_group: int = SMALL_GROUP) -> DataFrame:
    """Per group: ``p<100p>`` columns with exact linear-interpolated percentiles."""
    small_group = max(int(small_group), int(accuracy))
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    small_keys = broadcast_if_small(sizes.where(F.col("n") <= small_group).select(*keys))
    large_keys = broadcast_if_small(sizes.where(F.col("n") > small_group).select(*keys))
    small = values.join(small_keys, keys, "left_semi").groupBy(*keys).agg(
        F.percentile(value, [float(p) for p in ps]).alias("pv"))
    small = small.select(*keys, *[F.col("pv")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)])
    large = _bracketed_percentiles(values.join(large_keys, keys, "left_semi"), keys, value, ps, accuracy)
    return small.unionByName(large)


def _bracketed_percentiles(values: DataFrame, keys: list[str], value: str, ps, accuracy: int) -> DataFrame:
    """Exact percentiles of groups holding at least ``accuracy`` values."""
    eps = 2.0 / accuracy
    lo_q = [max(0.0, p - eps) for p in ps]
    hi_q = [min(1.0, p + eps) for p in ps]
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, lo_q, accuracy).alias("lo"),
        F.percentile_approx(value, hi_q, accuracy).alias("hi"),
    )
    targets = stats.select(*keys, "n", F.posexplode(F.arrays_zip("lo", "hi")).alias("pi", "b")).select(
        *keys, "n", "pi", F.col("b.lo").alias("lo"), F.col("b.hi").alias("hi"))
    p_arr = F.array(*[F.lit(float(p)) for p in ps])
    targets = targets.withColumn("p", p_arr[F.col("pi")])
    pos = F.lit(1.0) + F.col("p") * (F.col("n") - 1)
    targets = targets.withColumn("f", F.floor(pos).cast("bigint")).withColumn("c", F.ceil(pos).cast("bigint")) \
        .withColumn("frac", pos - F.floor(pos))
    t_small = broadcast_if_small(targets.select(*keys, "pi", "lo", "hi"))
    joined = values.select(*keys, value).join(t_small, keys)
    below = joined.groupBy(*keys, "pi").agg(F.count_if(F.col(value) < F.col("lo")).alias("below"))
    band = joined.where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
    w = Window.partitionBy(*keys, "pi").orderBy(value)
    band = band.withColumn("j", F.row_number().over(w)).join(below, keys + ["pi"])
    band = band.withColumn("rank", F.col("below") + F.col("j")).join(targets.select(*keys, "pi", "f", "c", "frac"),
                                                                     keys + ["pi"])
    picked = band.groupBy(*keys, "pi").agg(
        F.max(F.when(F.col("rank") == F.col("f"), F.col(value))).alias("vf"),
        F.max(F.when(F.col("rank") == F.col("c"), F.col(value))).alias("vc"),
        F.first("frac").alias("frac"),
    )
    picked = picked.withColumn("v", F.col("vf") + F.col("frac") * (F.col("vc") - F.col("vf")))
    cols = [F.max(F.when(F.col("pi") == i, F.col("v"))).alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)]
    return picked.groupBy(*keys).agg(*cols)


def latency_report(log: DataFrame) -> DataFrame:
    """Per (strategy, index_name): requests, errors, p50/p95/p99 and max of ok latencies."""
    keys = ["strategy", "index_name"]
    once = log.dropDuplicates(["request_id"])
    counts = once.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "error").alias("errors"))
    ok = once.where((F.col("status") == "ok") & F.col("latency_ms").isNotNull()).select(*keys, "latency_ms")
    pct = exact_percentiles(ok, keys, "latency_ms")
    mx = ok.groupBy(*keys).agg(F.max("latency_ms").alias("max_ms"))
    out = counts.join(pct, keys, "left").join(mx, keys, "left")
    return out.select(*keys, F.col("requests").cast("bigint"), F.col("errors").cast("bigint"),
                      "p50", "p95", "p99", "max_ms")


def zero_hit_queries(log: DataFrame) -> DataFrame:
    """Served queries that found nothing, with how often they were asked.

    Distinct requests with status 'ok' are grouped by the query text trimmed
    and lower-cased. One row per query with at least one zero-hit request:
    its ok requests, those with no hits, and their share. The grouping
    combines map-side, so a query asked millions of times is one partial row
    per task before the shuffle.
    """
    once = log.dropDuplicates(["request_id"]).where(F.col("status") == "ok")
    key = F.lower(utrim(F.coalesce(F.col("query"), F.lit(""))))
    grouped = once.groupBy(key.alias("query")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("n_hits") == 0).alias("zero_hit_requests"))
    return grouped.where(F.col("zero_hit_requests") > 0).select(
        "query", F.col("requests").cast("bigint"), F.col("zero_hit_requests").cast("bigint"),
        (F.col("zero_hit_requests") / F.col("requests")).alias("zero_hit_share"))
