"""Quality rules: fixed limits, then robust outliers among text statistics.

Every text gets a few counts (words, symbols, repeated lines and windows).
A text fails outright when it is very short or mostly repeats itself. The rest
are judged against their own kind: for each language and source the minimum
covariance determinant estimate gives the centre and spread of the half of
texts that lie closest together, so junk cannot pull the estimate towards
itself, and a text whose Mahalanobis distance from that centre is beyond a
chi-square limit is rejected.

Texts never leave their partition. Only the transformed statistics are written
(to the shared checkpoint folder, a few numbers per text), and every pass over
them is a partial aggregation by group, so one source may hold most rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.words import NOT_SPACE, blocks, split_words, sums_by_text, window_hashes
from shelfrank.session import broadcast_if_small, cut_lineage, new_work_dir, ship_package

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

#: Transformed statistics, and for each the least spread a group is given, so
#: that a group of very uniform texts does not reject a slightly different one.
FEATURES = ("word_length", "symbols", "capitals", "marks", "repeats")
LEAST_SPREAD = (0.06, 0.06, 0.06, 0.06, 0.10)
#: A group's estimate counts as much as its language's when it has this many texts, less with fewer.
EVEN_GROUP = 200
C_STEPS = 3
#: Standard normal quantile of the chi-square limit: rejects about one normal text in a billion.
CUT_Z = 6.0

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SCHEMA = f"{_COUNTS}, features array<double>"


def _classes() -> dict[str, np.ndarray]:
    tables = {k: np.zeros(256, np.uint8) for k in ("symbols", "capitals", "marks", "chars")}
    tables["symbols"][list(SYMBOLS)] = 1
    tables["capitals"][0x41:0x5B] = 1
    tables["marks"][[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c not in SYMBOLS]] = 1
    tables["chars"][NOT_SPACE] = 1
    tables["chars"][0x80:0xC0] = 0  # continuation bytes of a character already counted
    return tables


def text_statistics(texts: list[bytes | None]) -> pd.DataFrame:
    """Counts and transformed statistics of each text; null has no words."""
    tables, out = _classes(), []
    for _, block in blocks(texts):
        words = split_words(block, NOT_SPACE, lower=False)
        count = {}
        for name, table in tables.items():
            count[name] = np.add.reduceat(table[words.data], words.firsts[:-1], dtype=np.int64)
        hashes, at = window_hashes(words, WINDOW)
        hashes = hashes + words.owners()[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        twice = at[np.union1d(order[1:][same], order[:-1][same])]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, twice, 1)
        np.add.at(change, twice + WINDOW, -1)
        n = np.diff(words.bounds)
        repeats = sums_by_text(np.cumsum(change)[:-1] > 0, words.bounds)
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in block]
        least = np.maximum(n, 1)
        out.append(pd.DataFrame({
            "n_words": n, "word_chars": count["chars"], "n_symbols": count["symbols"],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines], "n_repeat_words": repeats,
            "features": list(np.column_stack([
                np.log((count["chars"] + 5.0) / (least + 1.0)),
                np.sqrt(count["symbols"] / least),
                np.sqrt(count["capitals"] / np.maximum(count["chars"], 1)),
                np.sqrt(count["marks"] / least),
                np.sqrt(repeats / least),
            ])),
        }))
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(columns=[x.split()[0] for x in _SCHEMA.split(", ")])


def statistics_column(text: Column) -> Column:
    """Struct column of a text's counts and transformed statistics."""

    @F.pandas_udf(_SCHEMA)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield text_statistics(batch.tolist())

    return measured.asNondeterministic()(text.cast("binary"))  # evaluated once, not again in each filter


def base_failed(stats: Column) -> Column:
    """Too short, or repeating itself too much."""
    n = stats["n_words"]
    return (n < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def _chi_square(z: float, p: int) -> float:
    """Chi-square quantile by the cube-root normal approximation."""
    return p * (1 - 2 / (9 * p) + z * (2 / (9 * p)) ** 0.5) ** 3


def _distance(features: Column, centre: Column, inverse: Column) -> Column:
    p = len(FEATURES)
    off = [features[i] - centre[i] for i in range(p)]
    return sum((off[i] * off[j] * inverse[i * p + j] for i in range(p) for j in range(p)), F.lit(0.0))


def _inverted(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    p, floor = len(FEATURES), np.diag(np.square(LEAST_SPREAD))
    for batch in moments:
        rows = []
        for _, r in batch.iterrows():
            centre = np.array(r["first"], float) / r["n"]
            spread = np.array(r["second"], float).reshape(p, p) / r["n"] - np.outer(centre, centre)
            rows.append((r["grp"], centre, np.linalg.inv(spread + floor).ravel()))
        yield pd.DataFrame(rows, columns=["grp", "centre", "inverse"])


@lru_cache(maxsize=1)
def _blended():
    """Centre, inverse covariance and scale between a group's own and its language's, by the group's share."""

    @F.pandas_udf("centre array<double>, inverse array<double>, scale double")
    def blended(share: pd.Series, own: pd.DataFrame, language: pd.DataFrame) -> pd.DataFrame:
        p, rows = len(FEATURES), []
        for w, a, b in zip(share, own.itertuples(index=False), language.itertuples(index=False), strict=True):
            spread = w * np.linalg.inv(np.reshape(a.inverse, (p, p))) + (1 - w) * np.linalg.inv(np.reshape(b.inverse, (p, p)))
            rows.append((w * np.array(a.centre) + (1 - w) * np.array(b.centre), np.linalg.inv(spread).ravel(), w * a.scale + (1 - w) * b.scale))
        return pd.DataFrame(rows, columns=["centre", "inverse", "scale"])

    return blended


def _moments(rows: DataFrame) -> DataFrame:
    p, x = len(FEATURES), F.col("features")
    sums = rows.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(x[i]) for i in range(p)]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(p) for j in range(p)]).alias("second"),
    )
    return sums.mapInPandas(_inverted, "grp string, centre array<double>, inverse array<double>")


def fit_outlier_limits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Minimum covariance determinant estimate of each (lang, source) of ``docs``.

    Reads ``text``, ``lang`` and ``source``; null languages and sources are
    groups of their own. Texts that fail the fixed limits take no part. Starts
    from medians and repeats: take the closest half, estimate again. Each
    group's estimate is drawn towards that of its language, the more the fewer
    texts it has, so one more text never changes verdicts abruptly. Returns
    ``of_lang, of_source, centre, inverse, scale``; scale brings the group's median
    distance to that of a normal distribution.
    """
    ship_package(spark)
    path = new_work_dir(spark, "text-statistics")
    stats = F.col("stats")
    docs.select(docs["lang"], docs["source"], statistics_column(docs["text"]).alias("stats")).where(~base_failed(stats)).select(
        "lang", "source", stats["features"].alias("features")).write.parquet(path)
    measured = spark.read.parquet(path)
    own, language = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang"))
    rows = measured.select("features", F.explode(F.array(own, language)).alias("grp"))
    kinds = measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "n", own.alias("own"), language.alias("language"))

    p = len(FEATURES)
    middle = rows.groupBy("grp").agg(*[F.percentile_approx(F.col("features")[i], 0.5).alias(f"m{i}") for i in range(p)])
    near = rows.join(middle, "grp").select("grp", "features", F.array(*[F.col(f"m{i}") for i in range(p)]).alias("centre"))
    start = F.array(*[F.lit(1.0 / LEAST_SPREAD[i] ** 2 if i == j else 0.0) for i in range(p) for j in range(p)])
    limits = cut_lineage(near.groupBy("grp").agg(F.first("centre").alias("centre")).select("grp", "centre", start.alias("inverse")))
    for step in range(C_STEPS + 1):
        near = rows.join(limits, "grp").select("grp", "features", _distance(F.col("features"), F.col("centre"), F.col("inverse")).alias("d"))
        half = cut_lineage(near.groupBy("grp").agg(F.percentile_approx("d", 0.5, 10000).alias("half")))
        if step < C_STEPS:
            limits = cut_lineage(_moments(near.join(half, "grp").where(F.col("d") <= F.col("half"))))
    scale = F.greatest(F.col("half") / _chi_square(0.0, p), F.lit(1.0))
    fitted = cut_lineage(limits.join(half, "grp").select("grp", F.struct("centre", "inverse", scale.alias("scale")).alias("fit")))
    both = kinds.join(fitted.select(F.col("grp").alias("own"), F.col("fit").alias("of_own")), "own").join(
        fitted.select(F.col("grp").alias("language"), F.col("fit").alias("of_language")), "language")
    share = F.col("n") / (F.col("n") + EVEN_GROUP)
    return cut_lineage(both.select("of_lang", "of_source", _blended()(share, "of_own", "of_language").alias("b")).select("of_lang", "of_source", "b.*"))


def _of_kind() -> Column:
    return F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, then ``stats`` and ``verdict`` structs, for every row.

    ``verdict`` holds ``base_failed``, ``distance`` (null without words or
    estimate) and ``kept``. Columns of ``docs`` with those names stay apart:
    address the result's by the two last positions or use `quality_report`
    and `keep_good`. Null and empty texts fail; repeated rows are judged alike.
    """
    limits = fit_outlier_limits(spark, docs)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["lang"], docs["source"],
                       statistics_column(docs["text"]).alias("stats"))
    judged = rows.join(broadcast_if_small(limits), _of_kind(), "left")
    distance = _distance(F.col("stats.features"), F.col("centre"), F.col("inverse")) / F.col("scale")
    failed = base_failed(F.col("stats"))
    usual = F.coalesce(distance <= _chi_square(CUT_Z, len(FEATURES)), F.lit(True))
    return judged.select("doc", "stats", F.struct(failed.alias("base_failed"), distance.alias("distance"),
                                                  (~failed & usual).alias("kept")).alias("verdict"))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``."""
    return judge_quality(spark, docs).where("verdict.kept").select("doc.*")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(spark, docs).select(
        "doc.doc_id", *[f"stats.{x.split()[0]}" for x in _COUNTS.split(", ")], "verdict.base_failed", "verdict.kept", "verdict.distance")
