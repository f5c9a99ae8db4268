"""Near-copies of texts: MinHash bands propose, odd sketches sift, whole sets decide.

A text is its set of distinct word shingles. Texts whose sets have a Jaccard
similarity at or above the threshold are linked, and linked texts form groups.

1. Each text gets MinHash samples in bands. Texts with equal sets count as one.
2. Sets that share a band go to the same neighbourhood: each points to the
   smallest set of its band, never to all others, so a band shared by
   thousands costs thousands of rows, not their square.
3. Inside a neighbourhood the samples are folded into odd sketches, parity
   bitmaps whose XOR population count estimates the similarity of two sets.
   Pairs far below the threshold are passed over; the rest are confirmed on
   the whole sets. Only links that join two groups are kept.

At a similarity of 0.8 two sets share none of the 24 bands once in 14,000
pairs; in a neighbourhood all its sets are compared, which closes most of that gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.components import connected_components
from shelfrank.llm.words import NOT_SPACE, blocks, split_words, window_hashes
from shelfrank.session import broadcast_if_small, cut_lineage, new_work_dir, ship_package

SIMILAR_PERCENT = 80
SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Larger neighbourhoods are compared block by block, each pair of blocks in a task of its own.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(20).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of fewer words is one shingle of them all; without words, empty.
    """
    for _, block in blocks(texts):
        words = split_words(block, NOT_SPACE)
        hashes, at = window_hashes(words, width)
        ends = np.searchsorted(at, words.bounds)
        for i in range(len(block)):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            if 0 < len(own) < width:
                yield np.array([xxhash.xxh3_64_intdigest(own.tobytes())], np.uint64)
            else:
                yield np.unique(hashes[ends[i] : ends[i + 1]])


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each of the sample permutations."""
    if len(shingles) < 64:
        return (shingles[:, None] * _FACTORS).min(axis=0)
    return np.array([(shingles * f).min() for f in _FACTORS])


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of how many samples fall on each bit."""
    spread = (samples ^ (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(48))) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.bincount((spread >> np.uint64(32)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Similarity of two sets from the population count of their sketches' XOR."""
    share = np.minimum(2 * differing_bits / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - share)


def linked_groups(sets: list[np.ndarray], sketches: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """Group number of each set, where links join sets into groups.

    Grows one group at a time and compares each member only with sets not yet
    in a group, so a dense neighbourhood takes few comparisons.
    """
    least = percent / 100
    least -= 6 * (least * (1 - least) / SAMPLES) ** 0.5  # six deviations of the estimate
    sizes, group = np.array([len(s) for s in sets]), np.full(len(sets), -1)
    left = np.arange(len(sets))
    while len(left):
        group[left[0]] = left[0]
        front, left = [left[0]], left[1:]
        while front and len(left):
            x = front.pop()
            small, large = np.minimum(sizes[left], sizes[x]), np.maximum(sizes[left], sizes[x])
            differing = np.bitwise_count(sketches[left] ^ sketches[x]).sum(axis=1)
            near = (100 * small >= percent * large) & (estimated_similarity(differing) >= least)
            joined = np.zeros(len(left), bool)
            for low in range(0, int(near.sum()), 1000):
                part = np.flatnonzero(near)[low : low + 1000]
                every = np.concatenate([sets[k] for k in left[part]])
                found = sets[x][np.minimum(np.searchsorted(sets[x], every), sizes[x] - 1)] == every
                shared = np.add.reduceat(found, np.concatenate(([0], np.cumsum(sizes[left[part]])[:-1])), dtype=np.int64)
                joined[part] = 100 * shared >= percent * (sizes[left[part]] + sizes[x] - shared)
            group[left[joined]] = group[x]
            front.extend(left[joined])
            left = left[~joined]
    return group


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _banded(text: Column, width: int) -> Column:
    """Set size, key of the set, and a key per band."""

    @F.pandas_udf("n_shingles long, set_key long, bands array<long>")
    def banded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.tolist(), width):
                bands = None
                if len(shingles):
                    rolled = minhash(shingles).reshape(BANDS, ROWS)
                    bands = [xxhash.xxh3_64_intdigest(r.tobytes(), i) - (1 << 63) for i, r in enumerate(rolled)]
                rows.append((len(shingles), _set_key(shingles), bands))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return banded.asNondeterministic()(text.cast("binary"))


def _whole_sets(text: Column, width: int) -> Column:
    @F.pandas_udf("found_key long, shingles binary, sketch binary")
    def whole(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [(_set_key(s), s.tobytes(), odd_sketch(minhash(s)).tobytes() if len(s) else b"") for s in shingle_sets(batch.tolist(), width)],
                columns=["found_key", "shingles", "sketch"])

    return whole.asNondeterministic()(text.cast("binary"))


def _links_within(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        keys = rows["set_key"].to_numpy()
        group = linked_groups(sets, sketches, percent)
        return pd.DataFrame({"a": keys, "b": keys[group]})[group != np.arange(len(rows))]

    return links


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_copy_groups(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                     block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, text_key`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    row that holds it. Null, empty and wordless texts are linked with nothing.
    Rows that repeat an id are judged by their own text.
    """
    ship_package(spark)
    path = new_work_dir(spark, "text-bands")
    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))
    docs.select("doc_id", text_key(F.col("text")).alias("text_key"), _banded(F.col("text"), width).alias("s")).select("doc_id", "text_key", "s.*").write.parquet(path)
    texts = spark.read.parquet(path)

    members = texts.where("n_shingles > 0").select("set_key", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy(F.col("band").alias("in_band")).agg(F.min("set_key").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = cut_lineage(connected_components(
        members.join(shared, F.col("band") == F.col("in_band")).select(F.col("set_key").alias("a"), "b")))

    one_each = texts.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first"))
    chosen = near.join(one_each, F.col("node") == F.col("set_key")).select("set_key", "component", "first.*")
    volume = chosen.groupBy(F.col("component").alias("whole")).agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    chosen = chosen.join(volume, F.col("component") == F.col("whole")).select(
        F.col("doc_id").alias("of_doc"), "set_key", "component", "n_blocks", F.pmod(F.hash("set_key"), "n_blocks").alias("block"))
    sets = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("of_doc"))).select("set_key", "component", "n_blocks", "block", _whole_sets(F.col("text"), width).alias("s"))
    # Every pair of blocks meets once; a neighbourhood of one block meets itself.
    others = F.when(F.col("n_blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda x: x != F.col("block")))
    tasks = sets.where("s.found_key = set_key").select("set_key", "component", "block", F.explode(others).alias("other"), "s.shingles", "s.sketch")
    links = tasks.groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).applyInPandas(
        _links_within(percent), "a long, b long")

    groups = connected_components(links)
    node = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))
    placed = texts.join(groups, F.col("set_key") == F.col("node"), "left").select("doc_id", "text_key", "n_shingles", node.alias("of_group"))
    firsts = placed.where("of_group is not null").groupBy(F.col("of_group").alias("grp")).agg(F.min("doc_id").alias("first_id"))
    found = placed.join(firsts, F.col("of_group") == F.col("grp"), "left")
    component = F.coalesce("first_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key")


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-copies of a row with a smaller id.

    Of rows that repeat both id and text one stays; of rows that share only
    the id, each is judged by its own text.
    """
    groups = cut_lineage(near_copy_groups(spark, docs).select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "n_shingles", "kept"))
    same = docs["doc_id"].eqNullSafe(F.col("of_doc")) & (text_key(docs["text"]) == F.col("of_text"))
    copies = groups.where("not kept").select("of_doc", "of_text").distinct()
    repeated = groups.where("kept and n_shingles > 0").groupBy("of_doc", "of_text").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("of_doc", "of_text")
    once = docs.join(broadcast_if_small(copies.unionByName(repeated)), same, "left_anti")
    return once.unionByName(docs.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among the documents of ``folder``, on shingles of two words."""
    return near_copy_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"), width=2)
