"""Named parquet tables in a folder, plus the row order of the catalog file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_class",
    "category_hierarchy",
    "product_description",
    "product_features",
    "rating_count",
    "average_rating",
    "review_count",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long text or vectors: their per-row work is spread
# over the cluster even when the files arrive as a few large row groups.
HEAVY_TABLES = {"products", "product_feed", "embedding_cache", "search_requests"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the session's cores when it has fewer splits.

    A large table already scans as thousands of splits and is left alone; a
    table stored as one big row group would otherwise run its text and
    vector work in a single task.
    """
    spark = df.sparkSession
    try:
        cores = int(spark.sparkContext.defaultParallelism)
    except Exception:
        return df
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if name in HEAVY_TABLES else df


def read_products(spark: SparkSession, base: str) -> DataFrame:
    """The raw catalog with its position in the export.

    ``src_file`` and ``src_row`` come from the parquet reader's metadata, so
    "the later row of the file wins" holds however the scan is split.
    """
    df = spark.read.parquet(table_path(base, "products"))
    return spread(df.select(
        *PRODUCT_COLUMNS,
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    ))
