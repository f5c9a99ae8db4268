"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# A side is broadcast only when its counted rows and their serialised size
# stay under these bounds.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def build_session(master: str | None = None, app: str = "shelfrank", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; they keep
            # whatever the cluster configured.
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Written tables and stream checkpoints of the jobs live below it, so that
    they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store) before running jobs"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/shelfrank/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise to the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like `cut_lineage`, for wide or large rows: written as Parquet, which packs them and reads back only the columns asked for."""
    folder = new_work_dir(df.sparkSession, "written")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` stays under both bounds, measured in one bounded pass.

    At most ``max_rows + 1`` rows are counted and their size summed as JSON
    text, a fair stand-in for their size in memory.
    """
    probe = df.limit(max_rows + 1)
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    row = probe.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    n, b = int(row["n"] or 0), int(row["b"] or 0)
    return n <= max_rows and b <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``df`` only after measuring it under both bounds.

    Beyond either bound the plain DataFrame is returned and the planner picks
    a shuffle join, with adaptive skew splitting for hot keys.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def start_on_disk_state(spark: SparkSession, writer):
    """Start a streaming query whose state lives in RocksDB on local disk.

    The state of the library's streams grows with the data (request ids seen,
    each product's winning event), so it is kept off the executor heap. The
    provider is set only while the query starts and the session's own value
    is restored afterwards; the checkpoint records the provider, so restarts
    keep it.
    """
    before = spark.conf.get(_STATE_PROVIDER_KEY, None)
    spark.conf.set(_STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(_STATE_PROVIDER_KEY)
        else:
            spark.conf.set(_STATE_PROVIDER_KEY, before)


def default_parallelism(spark: SparkSession) -> int:
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


#: Rows go to Python in batches of about this many bytes: both sides hold a
#: batch several times over, in every worker.
PYTHON_BATCH_BYTES = 4 * 1024 * 1024

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Steps that run Python on executors (pandas functions, grouped maps) call
    this first. The package is zipped in memory, written once under the
    shared checkpoint folder and added to the context's Python path; a
    cluster that already installs the package is unaffected. Also bounds the
    batches these steps read.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(PYTHON_BATCH_BYTES))
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in sorted(os.walk(pkg_dir)):
            for name in sorted(names):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    data = buf.getvalue()
    target = f"{checkpoint_root(spark)}/shelfrank/pkg-{hashlib.sha256(data).hexdigest()[:16]}/shelfrank.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
