"""Every query that has reference SQL returns what the SQL returns.

The SQL files sit beside the operators and state each query's result over
the raw tables in DuckDB; the job of the same name runs on Spark.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from shelfrank import jobs
from shelfrank.sql_checks import reference_sql

from .compare import assert_same_rows

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, connections, folder, name):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    if folder not in connections:
        connections[folder] = _duck(path)
    job = getattr(jobs, f"{name}_job")
    df = job(spark, path)
    rel = connections[folder].sql(SQL[name])
    assert list(rel.columns) == df.columns
    assert_same_rows(df.collect(), rel.fetchall())


def test_every_sql_file_names_a_job():
    missing = [n for n in SQL if not hasattr(jobs, f"{n}_job")]
    assert not missing
