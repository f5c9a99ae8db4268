"""The text corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. A stage
works on all rows its predecessor kept; all but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.byte_pairs import encode_and_check
from shelfrank.llm.decontaminate import remove_passages
from shelfrank.llm.language import keep_known
from shelfrank.llm.near_copies import keep_one_of_each
from shelfrank.llm.quality import keep_good
from shelfrank.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk: too short, repetitive, or unlike its language and source."""
    return keep_good(spark, docs)


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no recognised language."""
    return keep_known(spark, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_each(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark items in ``folder`` out of the texts."""
    return remove_passages(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenisation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to token ids, and compare what they decode to with the texts."""
    return encode_and_check(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-").lower())
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
