"""Exact join of texts whose sets of word shingles are similar.

1. All shingles have one global order: the most common ones come last, the
   others by hash. Similar sets share a shingle among the first few of each,
   their prefixes, so only texts that meet under such a shingle are compared.
   Texts with equal sets count as one, and shingles that bring the same texts
   together are used once.
2. Under each shingle a signature tree of bitmaps leaves out texts that can't
   share enough. What remains links texts into small neighbourhoods.
3. Each neighbourhood is joined on its whole sets by another signature tree.

No step misses a link, and none has a limit on how many texts may meet: large
groups are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.near_copies import shingle_sets
from shelfrank.llm.signature_tree import SignatureTree, bitmap, same_width
from shelfrank.llm.words import blocks
from shelfrank.session import broadcast_if_small, cut_lineage, new_work_dir, ship_package

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
#: A shingle with at least this fraction of all repeated ones is common, so there are never more of them than its inverse.
COMMON = 1 << 17
#: Texts whose shingles are counted together, in bytes.
COUNTED_BYTES = 4 << 20
#: Larger groups are compared block by block: texts under one shingle, and shingles of a neighbourhood.
BLOCK_TEXTS = 4096
BLOCK_SHINGLES = 500_000


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def prefix(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in the global order: two similar sets always share one of them."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        often = np.where(common[at] == shingles, counts[at], 0)
        if often.any():
            return shingles[np.argsort(often, kind="stable")[:length]]
    return shingles[:length]


def _repeated(width: int):
    """Shingles that occur in several texts of a stretch, and in how many."""

    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in blocks(batch["text"].tolist(), COUNTED_BYTES):
                shingles, n = np.unique(np.concatenate(list(shingle_sets(texts, width))), return_counts=True)
                yield pd.DataFrame({"shingle": shingles[n > 1].view(np.int64), "n": n[n > 1]})

    return repeated


def _described(text: Column, width: int, percent: int, held) -> Column:
    """Set size, key of the set, its smallest shingle, its prefix and its bitmap."""

    @F.pandas_udf("n_shingles long, set_key long, least long, prefix array<long>, bits binary")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        common, counts = held.value
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.tolist(), width):
                first = prefix(s, common, counts, percent).view(np.int64) if len(s) else None
                rows.append((len(s), set_key(s), int(s[:1].view(np.int64).sum()), first, bitmap(s).tobytes() if len(s) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "least", "prefix", "bits"])

    return described.asNondeterministic()(text)


def _whole_sets(text: Column, width: int) -> Column:
    @F.pandas_udf("found_key long, shingles binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(set_key(s), s.tobytes()) for s in shingle_sets(batch.tolist(), width)], columns=["found_key", "shingles"])

    return whole.asNondeterministic()(text)


def _tasks(rows: DataFrame, key: list[str], n_blocks: Column) -> DataFrame:
    """Rows in tasks by ``key``; beyond one block, a task for every pair of blocks, and a row in each that needs it."""
    rows = rows.withColumn("n_blocks", n_blocks.cast("int")).withColumn("block", F.pmod(F.hash("set_key"), F.col("n_blocks")))
    others = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda x: x != F.col("block")))
    task = F.xxhash64(*key, F.least("block", "other"), F.greatest("block", "other"))
    return rows.withColumn("other", F.explode(others)).withColumn("task", task).drop("n_blocks", "block", "other")


def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of one task after another, from rows sorted by task."""
    rest = None
    for batch in batches:
        rows = {c: batch[c].to_numpy() for c in batch.columns}
        if rest is not None:
            rows = {c: np.concatenate((rest[c], rows[c])) for c in rows}
        edges = [0, *(np.flatnonzero(np.diff(rows["task"])) + 1).tolist()]
        for low, high in pairwise(edges):
            yield {c: x[low:high] for c, x in rows.items()}
        rest = {c: x[edges[-1] :] for c, x in rows.items()}
    if rest is not None and len(rest["task"]):
        yield rest


def _linked(percent: int):
    """Links between the sets of each task: by whole sets where rows have them, else those that bitmaps allow."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_task(batches):
            order = np.argsort(rows["least"], kind="stable")  # similar sets often share their smallest shingle
            keys, sets, confirm = rows["set_key"][order], None, None
            if "shingles" in rows:
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"][order]]
                bits, sizes = same_width([bitmap(s) for s in sets]), np.array([len(s) for s in sets])

                def confirm(a: int, b: int, sets=sets) -> bool:
                    small, large = sorted((sets[a], sets[b]), key=len)
                    shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                    return 100 * shared >= percent * (len(small) + len(large) - shared)
            else:
                bits, sizes = same_width([np.frombuffer(b, np.uint64) for b in rows["bits"][order]]), rows["n_shingles"][order]
            label = SignatureTree(bits, sizes).groups(percent, confirm)
            joined = label != np.arange(len(label))
            if joined.any():
                yield pd.DataFrame({"a": keys[joined], "b": keys[label[joined]]})

    return linked


def _links(tasks: DataFrame, percent: int) -> DataFrame:
    return tasks.repartition("task").sortWithinPartitions("task").mapInPandas(_linked(percent), "a long, b long")


def similar_texts(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                  block_texts: int = BLOCK_TEXTS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two texts are linked when their sets of distinct shingles of ``width``
    words (A-Z lower-cased; a shorter text is one shingle) have a Jaccard
    similarity of at least ``percent``. ``component_id`` is the smallest id
    reachable over links. Null, empty and wordless texts are linked with
    nothing. Rows that repeat an id are texts of their own; null ids name no
    component unless all its ids are null.
    """
    ship_package(spark)
    path = new_work_dir(spark, "jaccard-join")
    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("binary").alias("text"))
    counted = cut_lineage(docs.select("text").mapInPandas(_repeated(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counted.where(F.col("n") * COMMON >= max(total, 1)).toPandas()
    common = common.assign(shingle=common["shingle"].to_numpy(np.int64).view(np.uint64)).sort_values("shingle")
    held = spark.sparkContext.broadcast((common["shingle"].to_numpy(np.uint64), common["n"].to_numpy(np.int64)))

    # Written, so that the row numbers stay the same whatever is run again.
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _described(F.col("text"), width, percent, held).alias("s")).select(
        "row", "doc_id", "s.*").write.parquet(path)
    texts = spark.read.parquet(path)
    first = broadcast_if_small(cut_lineage(texts.where("n_shingles > 0").groupBy("set_key").agg(F.min("row").alias("first_row")).select("first_row")))
    sets = texts.join(first, F.col("row") == F.col("first_row"), "left_semi")

    # Row numbers stand for sets here: neighbours are alike, so they take far less room in a shuffle than keys.
    tokens = sets.select(F.explode("prefix").alias("token"), "row", "n_shingles")
    shared = tokens.groupBy(F.col("token").alias("of_token")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("of_token")
    # Sizes of similar sets differ by less than one class.
    size_class = F.floor(F.log("n_shingles") / float(np.log(100 / percent) + 1e-9))
    meeting = cut_lineage(tokens.join(shared, F.col("token") == F.col("of_token")).select(
        "token", "row", F.explode(F.array(size_class, size_class - 1)).alias("size_class")))
    same = meeting.groupBy("token", "size_class").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("x"), F.min("row").alias("low")).where("n > 1")
    chosen = same.groupBy("n", "x", "low").agg(F.min(F.struct("token", "size_class")).alias("g")).select(
        F.col("g.token").alias("t"), F.col("g.size_class").alias("c"), F.col("n").alias("n_texts"))
    met = meeting.join(broadcast_if_small(cut_lineage(chosen)), (F.col("token") == F.col("t")) & (F.col("size_class") == F.col("c"))).select("token", "size_class", F.col("row").alias("of_row"), "n_texts")
    met = met.join(sets.select("row", "set_key", "n_shingles", "least", "bits"), F.col("of_row") == F.col("row"))
    tasks = _tasks(met, ["token", "size_class"], F.ceil(F.col("n_texts") / block_texts)).select("task", "set_key", "n_shingles", "least", "bits")
    near = cut_lineage(connected_components(_links(tasks, percent)))

    found = near.join(sets.select("doc_id", "set_key", "n_shingles", "least"), F.col("node") == F.col("set_key"))
    volume = near.join(sets.select("set_key", "n_shingles"), F.col("node") == F.col("set_key")).groupBy(F.col("component").alias("whole")).agg(
        F.sum("n_shingles").alias("volume"))
    found = cut_lineage(found.join(volume, F.col("component") == F.col("whole")).select(F.col("doc_id").alias("of_doc"), "set_key", "least", "component", "volume"))
    # Another row with the id may have another text, so its set is told by its key.
    members = docs.join(broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col("of_doc"))).select(
        "component", "volume", "set_key", "least", _whole_sets(F.col("text"), width).alias("s")).where("s.found_key = set_key").select(
        "component", "volume", "set_key", "least", "s.shingles")
    links = _links(_tasks(members, ["component"], F.ceil(F.col("volume") / block_shingles)).select("task", "set_key", "least", "shingles"), percent)

    groups = connected_components(links)
    placed = texts.select("doc_id", "n_shingles", "set_key").join(groups, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("of_group"))
    names = placed.where("of_group is not null").groupBy(F.col("of_group").alias("grp")).agg(F.min("doc_id").alias("smallest"))
    return placed.join(names, F.col("of_group") == F.col("grp"), "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def similar_texts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts among the documents of ``folder``."""
    return similar_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"))
