"""Column functions for catalog text: trimming, tokens, search text, hashes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (the White_Space property, which
# includes tabs, newlines, NEL, no-break and ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# What the browser keeps of a query: ASCII letters, ASCII digits, white space.
_NOT_QUERY_CHAR = r"(?U)[^A-Za-z0-9\s]"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim Unicode white space at both ends; inner spacing is kept."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for null, empty or white-space-only strings."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def tokens(c) -> Column:
    """Lower-cased tokens of a text column, in order, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))


def clean_query(c) -> Column:
    """Delete all but ASCII letters, digits and white space, then trim."""
    return utrim(F.regexp_replace(col_of(c), _NOT_QUERY_CHAR, ""))


def build_search_text(name, klass, hierarchy, description, features) -> Column:
    """Join the non-empty trimmed pieces with '. '.

    The hierarchy's slashes and the features' pipes and colons become spaces.
    """
    pieces = [
        col_of(name),
        col_of(klass),
        F.translate(col_of(hierarchy), "/", " "),
        col_of(description),
        F.translate(col_of(features), "|:", "  "),
    ]
    return F.concat_ws(". ", *[F.nullif(utrim(p), F.lit("")) for p in pieces])


def sha256_hex(c) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of a string."""
    return F.sha2(col_of(c), 256)


def is_decimal(c) -> Column:
    return F.coalesce(col_of(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_double(c) -> Column:
    """A trimmed string as a double; blank or unparsable gives 0."""
    return F.coalesce(utrim(c).try_cast("double"), F.lit(0.0))


def parse_count(c) -> Column:
    """A float-formatted count (``'98.0'``) truncated toward zero; else 0."""
    return F.coalesce(utrim(c).try_cast("double").try_cast("bigint"), F.lit(0)).cast("bigint")
