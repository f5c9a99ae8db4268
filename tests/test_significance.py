"""Permutation tests against every way to swap, written out. All scores are made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from shelfrank.operators import significance


def scored(spark, runs: dict[str, list[float]]):
    return spark.createDataFrame([(r, f"q{i}", s) for r, own in runs.items() for i, s in enumerate(own)], "run_id string, query_id string, ndcg double")


def test_small_cases_equal_all_ways_by_hand(spark):
    # Three queries all better by different amounts: only "none swapped" and "all swapped" are as far from 0.
    runs = {"a": [0.1, 0.1, 0.1, 0.5], "b": [0.2, 0.3, 0.4, 0.5], "c": [0.1, 0.1, 0.1, 0.5], "d": [0.3, 0.0, 0.1, 0.6]}
    found = {(r["run_a"], r["run_b"]): r for r in significance.run_significance(scored(spark, runs)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")}
    assert (found["a", "b"]["p_value"], found["a", "b"]["differing"]) == (0.25, 3) and found["a", "b"]["delta"] == pytest.approx(0.15)
    assert (found["a", "c"]["p_value"], found["a", "c"]["differing"]) == (1.0, 0)
    diffs = np.subtract(runs["d"], runs["b"])
    every = [abs(np.dot(diffs, signs)) >= abs(diffs.sum()) - 1e-12 for signs in product((1, -1), repeat=4)]
    assert found["b", "d"]["p_value"] == pytest.approx(np.mean(every))


def test_many_queries_agree_with_all_ways_in_any_division(spark, monkeypatch):
    rng = np.random.default_rng(2)
    runs = {"a": rng.random(16).tolist(), "b": (rng.random(16) + 0.12).tolist(), "c": (rng.random(16) + 0.3).tolist()}
    exact = {(r["run_a"], r["run_b"]): r["p_value"] for r in significance.run_significance(scored(spark, runs)).collect()}
    monkeypatch.setattr(significance, "EXACT_QUERIES", 3)
    sampled = [{(r["run_a"], r["run_b"]): r["p_value"] for r in significance.run_significance(scored(spark, runs).repartition(n)).collect()} for n in (1, 7)]
    assert sampled[0] == sampled[1] == pytest.approx(exact, abs=0.01)
