"""Jobs whose result is not fixed by SQL: caches, persisted indexes, the
judged sample, reranking and the configuration study."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfrank import jobs


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_judged_sample_fits_its_budget_and_judges_only_itself(spark, base, scratch):
    got = jobs.build_judged_sample(spark, base, scratch, n_queries=5, budget=40).collect()
    ids = {kind: [r["id"] for r in got if r["kind"] == kind] for kind in ("product", "query")}
    assert len(ids["product"]) == len(set(ids["product"])) == 40 and len(ids["query"]) == len(set(ids["query"])) == 5
    judgments = {(r["query_id"], r["product_id"]) for r in jobs.load_judgments(spark, base).collect()}
    kept = {(q, p) for q, p in judgments if q in ids["query"] and p in ids["product"]}
    assert {(r["query_id"], r["product_id"]) for r in got if r["kind"] == "judgment"} == kept and kept
    # The best product of the first query is always taken.
    grades = jobs.load_judgments(spark, base).join(jobs.load_catalog(spark, base).select("product_id").distinct(), "product_id")
    first = jobs.select_judged_queries_job(spark, base).where("position = 1").first()["query_id"]
    best = grades.where(F.col("query_id") == first).orderBy(F.desc("grade"), "product_id").first()["product_id"]
    assert best in ids["product"]
    # A rerun finds the three committed tables and returns the same rows.
    assert sorted(map(tuple, jobs.build_judged_sample(spark, base, scratch, n_queries=5, budget=40).collect())) == sorted(map(tuple, got))


def test_run_study_covers_the_grid(spark, base):
    out = jobs.run_study(spark, base)
    configs = spark.read.parquet(f"{base}/index_configs.parquet").count()
    assert out.count() == configs * 10
    for r in out.collect():
        assert 0.0 <= r["ndcg"] <= 1.0 and 0.0 <= r["recall"] <= 1.0 and r["avg_query_time"] > 0
    # A hybrid method takes longer than the searches it is made of, and each method has its own time.
    times = {(r["index_name"], r["search_method"]): r["avg_query_time"] for r in out.collect()}
    for name in {index for index, _ in times}:
        assert times[name, "hybrid_rrf"] > times[name, "bm25"] + times[name, "vector"]
        assert len({t for (index, _), t in times.items() if index == name}) == 10
