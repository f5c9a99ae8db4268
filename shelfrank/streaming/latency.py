"""Served-latency percentiles kept current while the query log streams in.

Redelivered log rows are dropped by ``request_id`` across micro-batches (the
state store remembers every id seen), then a streaming aggregation keeps per
(strategy, index) the request and error counts, the maximum, and a
percentile sketch whose rank error is at most n / accuracy. The state lives
in RocksDB on local disk, since the set of request ids seen keeps growing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import start_on_disk_state
from shelfrank.sources.storage import commit_table, latest_commit, read_committed
from shelfrank.streaming.feed import arriving_rows

SKETCH_ACCURACY = 10_000


def latency_stream(events: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    ok = (F.col("status") == "ok") & F.col("latency_ms").isNotNull()
    once = events.dropDuplicates(["request_id"])
    return once.groupBy("strategy", "index_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.percentile_approx(F.when(ok, F.col("latency_ms")), [0.5, 0.95, 0.99], accuracy).alias("pct"),
        F.max(F.when(ok, F.col("latency_ms"))).alias("max_ms"),
    )


def stream_latency_report(spark: SparkSession, log_path: str, sink: str, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the log through the streaming report; returns the final table.

    Each micro-batch commits the complete (small) report with its batch id.
    A batch replayed after a stop writes a fresh folder, or nothing if its
    report was committed.
    """
    report = latency_stream(arriving_rows(spark, log_path, files_per_trigger)).select(
        "strategy", "index_name", F.col("requests").cast("bigint"), F.col("errors").cast("bigint"),
        F.col("pct")[0].alias("p50"), F.col("pct")[1].alias("p95"), F.col("pct")[2].alias("p99"), "max_ms")

    def write(batch: DataFrame, batch_id: int) -> None:
        done = latest_commit(batch.sparkSession, sink)
        if done is None or done["batch_id"] < batch_id:
            commit_table(batch, sink, info={"batch_id": batch_id})

    q = start_on_disk_state(spark, report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
                            .foreachBatch(write).trigger(availableNow=True))
    q.awaitTermination()
    return read_committed(spark, sink)
