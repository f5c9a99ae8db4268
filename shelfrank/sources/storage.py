"""Committed table folders on any Hadoop-compatible file system.

A table is written to a new data folder and only then made visible by a
small commit file naming that folder; readers follow the newest commit. A
rerun either finds the commit and skips the work, or writes a fresh folder,
so a stopped job never leaves a half-written table behind a commit and no
existing file is ever overwritten or removed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists.

    The file gets its name only once it is whole, so a stop while writing
    leaves nothing a reader would take for it.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    part = p.suffix(f".{uuid.uuid4().hex[:8]}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, p):
        raise OSError(f"could not name {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def table_bytes(spark: SparkSession, table: str) -> int:
    """Bytes of the files that make up the table as of its newest commit; 0 when never committed."""
    record = latest_commit(spark, table)
    return sum(folder_bytes(spark, f"{table.rstrip('/')}/{part}") for part in (record or {}).get("parts", []))


def _commits(table: str) -> str:
    return f"{table.rstrip('/')}/_commits"


def latest_commit(spark: SparkSession, table: str) -> dict | None:
    names = [n for n in list_names(spark, _commits(table)) if n.endswith(".json")]
    if not names:
        return None
    return json.loads(read_text(spark, f"{_commits(table)}/{names[-1]}"))


def is_committed(spark: SparkSession, table: str) -> bool:
    return latest_commit(spark, table) is not None


def commit_table(df: DataFrame, table: str, fmt: str = "parquet", info: dict | None = None,
                 parts: list[str] | None = None, partition_by: list[str] | None = None) -> dict:
    """Write ``df`` to a new data folder of ``table`` and commit it.

    With ``parts`` the commit lists earlier data folders that stay part of
    the table (an append); otherwise the new folder replaces them.
    """
    spark = df.sparkSession
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folder = f"data-{stamp}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{table.rstrip('/')}/{folder}")
    record = {"parts": [*(parts or []), folder], "format": fmt, **(info or {})}
    write_text(spark, f"{_commits(table)}/{stamp}.json", json.dumps(record))
    return record


def append_table(df: DataFrame, table: str, fmt: str = "parquet", info: dict | None = None) -> dict:
    """Add ``df`` as one more data folder of a committed table."""
    prev = latest_commit(df.sparkSession, table)
    return commit_table(df, table, fmt, info, parts=(prev or {}).get("parts", []))


def read_committed(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The table as of its newest commit, or None when never committed."""
    record = latest_commit(spark, table)
    if record is None:
        return None
    paths = [f"{table.rstrip('/')}/{p}" for p in record["parts"]]
    reader = spark.read.format(record.get("format", "parquet"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)
