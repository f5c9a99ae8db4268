"""Latency percentiles, exact and streamed, and facets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.plans import reports
from shelfrank.streaming.latency import stream_latency_report


def test_bracketed_percentiles_are_exact_on_a_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.lognormal(2.0, 0.7, 30_000).round(3)
    cold = rng.lognormal(1.0, 0.3, 37).round(3)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "g string, v double")
    # A small sketch accuracy sends the hot group through the bracketed path.
    got = {r["g"]: r for r in reports.exact_percentiles(df, ["g"], "v", accuracy=200, small_group=200).collect()}
    for name, vals in (("hot", hot), ("cold", cold)):
        for p in (0.5, 0.95, 0.99):
            assert got[name][f"p{int(p * 100)}"] == pytest.approx(float(np.percentile(vals, p * 100)), abs=1e-9)


def test_stream_report_agrees_with_batch_report(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/query_log.parquet"
    batch = {(r["strategy"], r["index_name"]): r for r in reports.latency_report(spark.read.parquet(path)).collect()}
    streamed = stream_latency_report(spark, path, f"{scratch}/report", f"{scratch}/ckpt")
    rows = {(r["strategy"], r["index_name"]): r for r in streamed.collect()}
    assert set(rows) == set(batch)
    for key, b in batch.items():
        s = rows[key]
        assert (s["requests"], s["errors"], s["max_ms"]) == (b["requests"], b["errors"], b["max_ms"])
    # A rerun on the same checkpoint finds nothing new and keeps the report.
    again = stream_latency_report(spark, path, f"{scratch}/report", f"{scratch}/ckpt")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, streamed.collect()))


def test_facets_order_and_blank_class(spark):
    index = spark.createDataFrame(
        [("1", "B", 4.0), ("2", "B", 0.0), ("3", "A", 5.0), ("4", "A", 3.0), ("5", "", 5.0), ("6", "C", 1.0)],
        "product_id string, product_class string, average_rating double")
    got = [tuple(r) for r in reports.facets(index, limit=2).collect()]
    assert got == [(1, "A", 2, 4.0), (2, "B", 2, 2.0)]
