"""Product lookups and display formatting of ranked hits.

Hydration is an equi-join after the top-k cut, so only the few hit rows ever
carry the wide text columns. Formatting follows what a browser shows:
descriptions cut at 220 UTF-16 code units, the first three features cut at
120, ratings with one decimal rounded from the exact binary value. Those two
rules (UTF-16 lengths and exact-binary rounding) have no Spark built-in, so a
small vectorised pandas function formats the already-cut hit rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.session import ship_package

DISPLAY_FIELDS = ["product_name", "product_class", "product_description", "product_features", "average_rating"]
DESCRIPTION_LIMIT = 220
FEATURES_LIMIT = 120
FEATURES_SHOWN = 3
ELLIPSIS = "…"
NO_RATING = "—"


def fetch_products(index: DataFrame, ids: DataFrame) -> DataFrame:
    """Index rows for the given ids, without the vector; unknown ids vanish."""
    keep = [c for c in index.columns if c not in ("embedding", "search_text")]
    return index.join(ids.select("product_id").distinct(), "product_id", "left_semi").select(*keep)


def hydrate_hits(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Hits with display fields; hits of unknown products keep null fields."""
    fields = index.select("product_id", *DISPLAY_FIELDS)
    return hits.join(fields, "product_id", "left")


def _utf16_cut(s: str, limit: int) -> str:
    units = s.encode("utf-16-le")
    if len(units) <= 2 * limit:
        return s
    return units[: 2 * limit].decode("utf-16-le", errors="ignore") + ELLIPSIS


def format_rating(v) -> str:
    if v is None or (isinstance(v, float) and v != v) or v == 0:
        return NO_RATING
    return str(Decimal(float(v)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def _format_description(s) -> str:
    return "" if s is None else _utf16_cut(str(s), DESCRIPTION_LIMIT)


def _format_features(s) -> str:
    if s is None or s == "":
        return ""
    return _utf16_cut(", ".join(str(s).split("|")[:FEATURES_SHOWN]), FEATURES_LIMIT)


_FORMAT_SCHEMA = T.StructType(
    [T.StructField("description", T.StringType()), T.StructField("features", T.StringType()),
     T.StructField("rating", T.StringType())]
)


@F.pandas_udf(_FORMAT_SCHEMA)
def _format_fields(desc: pd.Series, feats: pd.Series, rating: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "description": [_format_description(x) for x in desc],
        "features": [_format_features(x) for x in feats],
        "rating": [format_rating(None if pd.isna(x) else x) for x in rating],
    })


def format_hits(hydrated: DataFrame, keep: list[str]) -> DataFrame:
    """Display columns name, class, description, features, rating."""
    ship_package(hydrated.sparkSession)
    f = _format_fields(F.col("product_description"), F.col("product_features"), F.col("average_rating"))
    return hydrated.select(
        *keep,
        F.coalesce(F.col("product_name"), F.lit("")).alias("name"),
        F.coalesce(F.col("product_class"), F.lit("")).alias("class"),
        f.alias("fmt"),
    ).select(*keep, "name", "class", "fmt.description", "fmt.features", "fmt.rating")
