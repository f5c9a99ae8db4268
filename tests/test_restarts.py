"""Jobs stopped between two of their writes finish when run again."""

from __future__ import annotations

import pytest

from shelfrank import jobs
from shelfrank.sources import storage
from shelfrank.streaming import latency


def _stop_at(monkeypatch, module, name, call):
    """Let ``module.name`` raise on its ``call``-th call."""
    real, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)


def test_cache_receives_new_vectors_after_a_stop(spark, data_root, scratch, monkeypatch):
    base = f"{data_root}/sf0.001"
    with monkeypatch.context() as m:
        _stop_at(m, storage, "append_table", 1)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.embed_with_cache(spark, base, scratch)
    before = storage.read_committed(spark, f"{scratch}/embedding_cache").count()
    new = jobs.embed_with_cache(spark, base, scratch).where("source != 'cache'").count()
    assert new > 0
    assert storage.read_committed(spark, f"{scratch}/embedding_cache").count() == before + new
    jobs.embed_with_cache(spark, base, scratch)
    assert storage.read_committed(spark, f"{scratch}/embedding_cache").count() == before + new


def test_stream_report_survives_a_stop_before_its_commit(spark, data_root, scratch, monkeypatch):
    path = f"{data_root}/sf0.001/query_log.parquet"
    with monkeypatch.context() as m:
        _stop_at(m, storage, "write_text", 1)
        with pytest.raises(Exception, match="stopped"):
            latency.stream_latency_report(spark, path, f"{scratch}/report", f"{scratch}/ckpt")
    found = latency.stream_latency_report(spark, path, f"{scratch}/report", f"{scratch}/ckpt")
    whole = latency.stream_latency_report(spark, path, f"{scratch}/report2", f"{scratch}/ckpt2")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))


def test_commit_file_appears_whole_or_not_at_all(spark, scratch):
    storage.write_text(spark, f"{scratch}/a.json", "{}")
    assert storage.list_names(spark, scratch) == ["a.json"]
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{scratch}/a.json", "[]")
