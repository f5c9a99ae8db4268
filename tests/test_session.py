"""Size checks before broadcasting."""

from __future__ import annotations

from shelfrank.session import broadcast_if_small, fits_broadcast


def test_row_and_byte_bounds(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', 100) AS pad")
    assert fits_broadcast(df, max_rows=10, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=9, max_bytes=10_000)
    assert not fits_broadcast(df, max_rows=10, max_bytes=500)
    assert fits_broadcast(df.limit(0), max_rows=0, max_bytes=0)


def test_broadcast_hint_only_when_small(spark):
    small = spark.range(5)
    big = spark.range(50)
    hinted = broadcast_if_small(small, max_rows=10)
    assert hinted is not small
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert spark.range(100).join(hinted, "id").count() == 5
    assert broadcast_if_small(big, max_rows=10) is big
