"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from shelfrank import jobs

from .compare import assert_same_rows

NAMES = ["text_search", "hybrid_rrf", "per_query_metrics", "latency_report", "dedupe_qrels", "late_feed_events"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_under_other_partitioning(spark, data_root, name):
    base = f"{data_root}/odd"
    job = getattr(jobs, f"{name}_job")
    first = job(spark, base).collect()
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        again = job(spark, base).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert_same_rows(again, first, rel=1e-12)
