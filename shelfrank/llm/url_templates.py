"""URL filter: listed rules first, then the record of each host's path templates.

Every host gets a tree of path templates. Level by level, a path segment stays
as it is where many of the host's URLs share it, or many hosts know it; any
other segment (numbers, slugs, session ids) becomes a wildcard. URLs that a
rule decides are the labelled examples. A template whose labelled share of
blocked URLs doesn't differ from its siblings' is merged with them, and a
template is rejected when that share, smoothed towards the share the same
template has on all hosts, is high.

Only URLs are read, and all steps are aggregations and joins on host and
template, with partial aggregation for hosts that hold a large part of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import cut_lineage


class Rule(NamedTuple):
    """Applies to a host with all its subdomains, and to paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

#: Levels of the tree; segments beyond them count as one.
LEVELS = 4
#: A segment stays literal with this many URLs and this share of its branch,
MIN_URLS, MIN_SHARE = 10, 0.05
#: or on this many hosts.
MIN_HOSTS = 20
#: Standard errors by which a branch must differ to stand on its own.
DIFFERENT = 2.0
#: Labelled URLs that the smoothing is worth, and the blocked share that rejects.
SMOOTHING, REJECT_SHARE = 5.0, 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def _with_templates(rows: DataFrame) -> DataFrame:
    """Add ``template``: the path with variable segments as wildcards."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(1, LEVELS + 1):
        own = F.get("segments", F.lit(level - 1)) if level < LEVELS else F.nullif(
            F.array_join(F.slice("segments", LEVELS, F.greatest(F.size("segments"), F.lit(1))), "/"), F.lit(""))
        rows = cut_lineage(rows.withColumn("segment", own))
        branches = rows.where("segment is not null").groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("n"))
        whole = branches.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(F.sum("n").alias("n_all"))
        known = branches.groupBy(F.col("segment").alias("s")).agg(F.count_distinct("host").alias("n_hosts"))
        literal = branches.join(whole, (F.col("host") == F.col("h")) & (F.col("template") == F.col("t"))).join(known, F.col("segment") == F.col("s")).where(
            ((F.col("n") >= MIN_URLS) & (F.col("n") >= MIN_SHARE * F.col("n_all"))) | (F.col("n_hosts") >= MIN_HOSTS))
        literal = literal.select("h", "t", "s")
        same = (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")) & (F.col("segment") == F.col("s"))
        grown = F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("s", F.lit("*"))))
        rows = rows.join(literal, same, "left").withColumn("template", grown).drop("h", "t", "s", "segment")
    return cut_lineage(rows.drop("segments"))


def _judged_templates(rows: DataFrame) -> DataFrame:
    """``h, t, blocked_share`` of every template of every host."""
    labelled, blocked = F.count("found.verdict"), F.count_if(F.col("found.verdict") == "block")
    own = cut_lineage(rows.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(labelled.alias("n"), blocked.alias("b")))
    everywhere = own.groupBy(F.col("t").alias("t2")).agg(F.sum("n").alias("n2"), F.sum("b").alias("b2"))
    host = own.groupBy(F.col("h").alias("h3")).agg(F.sum("n").alias("n3"), F.sum("b").alias("b3"))
    beside = own.join(host, F.col("h") == F.col("h3"))
    rest, pooled = F.col("n3") - F.col("n"), F.col("b3") / F.col("n3")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / rest))
    apart = F.abs(F.col("b") / F.col("n") - (F.col("b3") - F.col("b")) / rest) > DIFFERENT * error
    beside = beside.withColumn("alone", F.when((F.col("n") > 0) & (rest > 0), apart).otherwise(F.lit(False))).drop("h3", "n3", "b3")
    merged = beside.where(~F.col("alone")).groupBy(F.col("h").alias("h4")).agg(F.sum("n").alias("n4"), F.sum("b").alias("b4"))
    every = beside.join(merged, F.col("h") == F.col("h4"), "left").join(everywhere, F.col("t") == F.col("t2"))
    # A branch without labelled URLs of its own has nothing to be like its siblings in.
    use = F.when(F.col("alone") | (F.col("n") == 0), F.struct("n", "b")).otherwise(F.struct(F.col("n4").alias("n"), F.col("b4").alias("b")))
    # Even odds where no host has labels for the template, so that nothing is rejected without evidence.
    prior = (F.col("b2") + SMOOTHING * 0.5) / (F.col("n2") + SMOOTHING)
    return every.select("h", "t", ((use["b"] + SMOOTHING * prior) / (use["n"] + SMOOTHING)).alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for every row of ``pages(page_id, url)``.

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and is judged by its template like any other; a template without labelled
    URLs on any host is allowed. Repeated rows are judged alike.
    """
    rows = pages.select(pages["page_id"].alias("page_id"), url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
    rows = _with_templates(rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    judged = rows.join(_judged_templates(rows), (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")))
    own = F.when(F.col("blocked_share") >= REJECT_SHARE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "template", "blocked_share")


def url_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page of ``folder``."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
