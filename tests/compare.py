"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted(zip(v["key"], v["value"])))
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "f", round(x, 6)))
        elif isinstance(x, tuple):
            out.append((False, "t", str(x)))
        else:
            out.append((x is None, type(x).__name__, "" if x is None else x))
    return tuple(out)


def _close(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def assert_same_rows(got, expected, rel: float = 1e-6) -> None:
    """Equal as multisets, floats within ``rel`` relative error."""
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} expected"
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
