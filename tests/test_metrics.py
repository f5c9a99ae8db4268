"""Ranking metrics on hand-computed cases ."""

from __future__ import annotations

import pytest

from shelfrank.operators import metrics

CASES = [
    # metric, ranking, grades, k, expected
    ("ndcg", ["b", "a"], {"a": 2, "b": 1}, 10, 0.8597186999),
    ("recall", ["a", "x", "b"], {"a": 2, "b": 1, "c": 0, "d": 1}, 25, 2 / 3),
    # 2 / log2(3) gained of 2 + 2 / log2(3) + 1 / 2 possible
    ("ndcg", ["rug", "lamp"], {"lamp": 2, "sofa": 2, "desk": 1}, 10, 0.3354350434),
    # the only relevant hit stands behind the cut
    ("ndcg", ["rug", "vase", "lamp"], {"lamp": 1}, 2, 0.0),
    # 2 of the 2 that fit are found, of 4 relevant ones
    ("recall", ["lamp", "sofa", "rug"], {"lamp": 1, "sofa": 2, "desk": 1, "vase": 1}, 2, 1.0),
    ("recall", ["lamp", "rug"], {"lamp": 0, "rug": 0}, 25, 0.0),
]


def _frames(spark, ranking, grades):
    runs = spark.createDataFrame([("r", "q", p, i + 1, 0.0) for i, p in enumerate(ranking)],
                                 "run_id string, query_id string, product_id string, rank int, score double")
    qrels = spark.createDataFrame([("q", p, g) for p, g in grades.items()],
                                  "query_id string, product_id string, grade int")
    return runs, qrels


@pytest.mark.parametrize("metric,ranking,grades,k,expected", CASES)
def test_hand_computed_cases(spark, metric, ranking, grades, k, expected):
    runs, qrels = _frames(spark, ranking, grades)
    kwargs = {"ndcg_k": k} if metric == "ndcg" else {"recall_k": k}
    row = metrics.ranking_metrics(runs, qrels, **kwargs).first()
    assert row[metric] == pytest.approx(expected, abs=1e-9)


def test_positions_ignore_rank_gaps_and_repeats(spark):
    # ranks 1, 5, 5 (repeated row) and 9 are positions 1, 2, 3.
    runs = spark.createDataFrame(
        [("r", "q", "b", 1, 0.9), ("r", "q", "a", 5, 0.5), ("r", "q", "a", 5, 0.5), ("r", "q", "c", 9, 0.1)],
        "run_id string, query_id string, product_id string, rank int, score double")
    qrels = spark.createDataFrame([("q", "a", 2), ("q", "b", 1)], "query_id string, product_id string, grade int")
    row = metrics.ranking_metrics(runs, qrels).first()
    assert row["ndcg"] == pytest.approx(0.8597186999, abs=1e-9)
    assert row["hits"] == 3
    assert row["precision"] == pytest.approx(2 / 25)


def test_unanswered_queries_score_zero_and_count_in_the_mean(spark):
    runs = spark.createDataFrame([("r", "q1", "a", 1, 1.0)],
                                 "run_id string, query_id string, product_id string, rank int, score double")
    qrels = spark.createDataFrame([("q1", "a", 2), ("q2", "b", 2)], "query_id string, product_id string, grade int")
    queries = spark.createDataFrame([("q1", "one"), ("q2", "two")], "query_id string, query string")
    per = metrics.per_query_metrics(runs, qrels, queries)
    rows = {r["query_id"]: r for r in per.collect()}
    assert rows["q1"]["ndcg"] == pytest.approx(1.0)
    assert rows["q2"]["ndcg"] == 0.0 and rows["q2"]["hits"] == 0
    mean = metrics.mean_metrics(per).first()
    assert mean["mean_ndcg"] == pytest.approx(0.5)
    assert mean["queries"] == 2


def test_ideal_uses_unknown_products_and_deduplicated_grades(spark):
    from shelfrank.operators.catalog import dedupe_qrels

    judgments = spark.createDataFrame(
        [(1, "q", "a", 0), (2, "q", "a", 2), (3, "q", "ghost", 2), (4, "q", "b", 2), (5, "q", "b", 1)],
        "id bigint, query_id string, product_id string, grade int")
    qrels = dedupe_qrels(judgments)
    grades = {r["product_id"]: r["grade"] for r in qrels.collect()}
    assert grades == {"a": 2, "ghost": 2, "b": 1}
    runs, _ = _frames(spark, ["a", "b"], {})
    row = metrics.ranking_metrics(runs, qrels).first()
    ideal = 2 / 1 + 2 / 1.584962500721156 + 1 / 2
    dcg = 2 / 1 + 1 / 1.584962500721156
    assert row["ndcg"] == pytest.approx(dcg / ideal, abs=1e-12)
    assert row["recall"] == pytest.approx(2 / 3)


def test_compare_runs_threshold(spark):
    per = spark.createDataFrame(
        [("base", "q1", 0.5), ("cand", "q1", 0.51), ("base", "q2", 0.2), ("cand", "q2", 0.6)],
        "run_id string, query_id string, ndcg double")
    summary, diffs = metrics.compare_runs(per, "base", "cand", 0.02)
    row = summary.first()
    assert row["delta"] == pytest.approx(0.205)
    assert row["verdict"] == "better"
    assert (row["improved"], row["worsened"]) == (1, 0)
    assert diffs.count() == 2
