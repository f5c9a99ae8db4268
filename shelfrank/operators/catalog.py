"""Catalog, query and judgment preparation, validation and summaries.

The raw tables arrive as strings with padding, blanks, repeats and junk.
These operators type and clean them without dropping anything later steps
rely on; deduplication is always a grouped ``max_by`` so a hot key is
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import (
    build_search_text,
    is_blank,
    is_decimal,
    parse_count,
    parse_double,
    utrim,
)
from shelfrank.functions.vectors import H64_DIMS, hashed_embedding

CATALOG_COLUMNS = [
    "product_id",
    "product_name",
    "product_class",
    "category_hierarchy",
    "product_description",
    "product_features",
    "average_rating",
    "rating_count",
    "review_count",
    "search_text",
]

INDEX_COLUMNS = [
    "product_id",
    "product_name",
    "product_class",
    "product_description",
    "product_features",
    "average_rating",
    "rating_count",
    "review_count",
    "search_text",
    "embedding",
]

_TEXT_FIELDS = [
    "product_id",
    "product_name",
    "product_class",
    "category_hierarchy",
    "product_description",
    "product_features",
]
_NUMERIC_FIELDS = ["rating_count", "average_rating", "review_count"]

# Relevance labels and the grades they map to.
LABEL_GRADES = {"exact": 2, "partial": 1, "irrelevant": 0}


def _grade_of(label: Column) -> Column:
    norm = F.lower(utrim(label))
    expr = None
    for name, grade in LABEL_GRADES.items():
        expr = (F.when(norm == name, F.lit(grade)) if expr is None else expr.when(norm == name, F.lit(grade)))
    return expr.cast("int")


def typed_product_columns(df: DataFrame) -> list[Column]:
    """Trimmed text fields, parsed numbers and the search text."""
    trimmed = {c: utrim(F.coalesce(F.col(c), F.lit(""))) for c in _TEXT_FIELDS}
    return [
        *[trimmed[c].alias(c) for c in _TEXT_FIELDS],
        parse_double(F.col("average_rating")).alias("average_rating"),
        parse_count(F.col("rating_count")).alias("rating_count"),
        parse_count(F.col("review_count")).alias("review_count"),
        build_search_text(
            trimmed["product_name"],
            trimmed["product_class"],
            trimmed["category_hierarchy"],
            trimmed["product_description"],
            trimmed["product_features"],
        ).alias("search_text"),
    ]


def prepare_catalog(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Typed catalog rows with search text; rows with a blank id are dropped.

    Repeated rows and repeated ids are kept. With ``keep_position`` the
    export position columns ride along for later last-row-wins choices.
    """
    extra = [F.col("src_file"), F.col("src_row")] if keep_position else []
    out = raw.where(~is_blank(F.col("product_id"))).select(*typed_product_columns(raw), *extra)
    return out.select(*CATALOG_COLUMNS, *[e for e in ("src_file", "src_row") if keep_position])


def latest_per_product(catalog: DataFrame) -> DataFrame:
    """One row per product_id: its last row in the export wins."""
    cols = [c for c in catalog.columns if c not in ("product_id", "src_file", "src_row")]
    winner = F.max_by(F.struct(*cols), F.struct("src_file", "src_row")).alias("w")
    return catalog.groupBy("product_id").agg(winner).select("product_id", "w.*")


def index_rows(raw: DataFrame, dims: int = H64_DIMS, columns: list[str] | None = None) -> DataFrame:
    """The search index rows: one per product_id with its hashed embedding.

    With ``columns`` only those are returned beside the id, and only what they
    need is read and shuffled: a struct of winners can't be pruned afterwards.
    """
    columns = [c for c in INDEX_COLUMNS if c == "product_id" or columns is None or c in columns]
    needed = {"search_text" if c == "embedding" else c for c in columns} - {"product_id"}
    catalog = prepare_catalog(raw, keep_position=True).select("product_id", *sorted(needed), "src_file", "src_row")
    return latest_per_product(catalog).select(
        *[hashed_embedding(F.col("search_text"), dims).alias(c) if c == "embedding" else F.col(c) for c in columns])


def prepare_queries(raw: DataFrame) -> DataFrame:
    """Queries with a non-blank trimmed id and text; extra columns dropped."""
    return raw.select(
        utrim(F.col("query_id")).alias("query_id"), utrim(F.col("query")).alias("query")
    ).where((F.col("query_id") != "") & (F.col("query") != ""))


def prepare_judgments(raw: DataFrame) -> DataFrame:
    """Judgments with labels mapped to grades 2, 1, 0; other labels dropped."""
    out = raw.select(
        F.col("id").cast("bigint").alias("id"),
        utrim(F.col("query_id")).alias("query_id"),
        utrim(F.col("product_id")).alias("product_id"),
        _grade_of(F.col("label")).alias("grade"),
    )
    return out.where(F.col("grade").isNotNull() & (F.col("query_id") != "") & (F.col("product_id") != ""))


def dedupe_qrels(judgments: DataFrame, order_col: str = "id") -> DataFrame:
    """One grade per (query_id, product_id): the row with the highest order wins."""
    return judgments.groupBy("query_id", "product_id").agg(
        F.max_by("grade", order_col).cast("int").alias("grade"), F.max(order_col).alias(order_col)
    )


def judged_queries(queries: DataFrame, qrels: DataFrame) -> DataFrame:
    """Prepared queries that have at least one judgment."""
    return queries.join(qrels.select("query_id").distinct(), "query_id", "left_semi")


def dataset_summary(catalog: DataFrame, queries: DataFrame, judgments: DataFrame) -> DataFrame:
    """Row counts of the prepared tables in one aggregate (no joins)."""
    parts = (
        catalog.select(F.lit("p").alias("kind"), F.lit(None).cast("int").alias("grade"))
        .unionByName(queries.select(F.lit("q").alias("kind"), F.lit(None).cast("int").alias("grade")))
        .unionByName(judgments.select(F.lit("j").alias("kind"), F.col("grade")))
    )
    return parts.agg(
        F.count_if(F.col("kind") == "p").alias("products"),
        F.count_if(F.col("kind") == "q").alias("queries"),
        F.count_if(F.col("kind") == "j").alias("judgments"),
        F.count_if((F.col("kind") == "j") & (F.col("grade") > 0)).alias("relevant"),
    )


def validate_products(raw: DataFrame) -> DataFrame:
    """Groups of the raw catalog by trimmed id that need attention."""
    trimmed = [utrim(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in _TEXT_FIELDS + _NUMERIC_FIELDS]
    rows = raw.select(*trimmed)
    bad = None
    for c in _NUMERIC_FIELDS:
        cond = (F.col(c) != "") & ~is_decimal(F.col(c))
        bad = cond if bad is None else (bad | cond)
    grouped = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[c for c in _TEXT_FIELDS + _NUMERIC_FIELDS if c != "product_id"])).alias(
            "distinct_rows"
        ),
        F.count_if(bad).alias("bad_numbers"),
    )
    verdict = (
        F.when(F.col("product_id") == "", "blank_id")
        .when(F.col("distinct_rows") > 1, "conflicting")
        .when(F.col("n_rows") > 1, "repeated")
        .otherwise("ok")
    )
    out = grouped.withColumn("verdict", verdict)
    return out.where((F.col("verdict") != "ok") | (F.col("bad_numbers") > 0)).select(
        "product_id", "n_rows", "distinct_rows", "bad_numbers", "verdict"
    )


def validate_judgments(raw: DataFrame, queries: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw judgments into (quarantine with one reason, kept judgments)."""
    j = raw.select(
        F.col("id").cast("bigint").alias("id"),
        utrim(F.coalesce(F.col("query_id"), F.lit(""))).alias("query_id"),
        utrim(F.coalesce(F.col("product_id"), F.lit(""))).alias("product_id"),
        _grade_of(F.col("label")).alias("grade"),
    )
    known_q = queries.select("query_id").distinct().withColumn("q_known", F.lit(True))
    known_p = catalog.select("product_id").distinct().withColumn("p_known", F.lit(True))
    j = j.join(known_q, "query_id", "left").join(known_p, "product_id", "left")
    reason = (
        F.when((F.col("query_id") == "") | (F.col("product_id") == ""), "blank_id")
        .when(F.col("grade").isNull(), "bad_label")
        .when(F.col("q_known").isNull(), "unknown_query")
        .when(F.col("p_known").isNull(), "unknown_product")
    )
    j = j.withColumn("reason", reason)
    usable = j.where(F.col("reason").isNull())
    latest = usable.groupBy("query_id", "product_id").agg(F.max("id").alias("latest_id"))
    usable = usable.join(latest, ["query_id", "product_id"]).withColumn(
        "reason", F.when(F.col("id") < F.col("latest_id"), F.lit("superseded"))
    )
    rejected = j.where(F.col("reason").isNotNull()).select("id", "reason").unionByName(
        usable.where(F.col("reason").isNotNull()).select("id", "reason")
    )
    kept = usable.where(F.col("reason").isNull()).select("id", "query_id", "product_id", "grade")
    return rejected, kept
