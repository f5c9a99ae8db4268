"""How likely a corpus makes each text: a context-mixing model, and word frequencies beside it.

The model predicts a text bit by bit. For each of several context lengths the
corpus gives counts of the next byte after the same bytes; each length is one
predictor. Their log odds are added with weights that a
gate picks by the bit's place in its byte. The weights start from those that
suit all training texts best and are refined on each text while it is read: a
stretch of text is scored first and learned from afterwards. The sum over all
bits is the text's probability.

Counts are gathered by Spark from all training texts. Context counts are a table
keyed by the full context, and a block of texts is joined with the contexts that
occur in it, so the model grows with the corpus and no task holds all of it. The
counted bytes also say all that the starting weights depend on, so these are
fitted where the contexts are made, without reading the texts again. Word counts grow with
the corpus, so only words frequent enough to be few (at most `FREQUENT`) go to
every task; all others meet their counts in a join, where none of them can be a
hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.words import NOT_SPACE, blocks, split_words, sums_by_text
from shelfrank.session import new_work_dir, ship_package

#: Bytes of context of each predictor; context and next byte fit in 48 bits.
ORDERS = (2, 3, 5)
#: Bytes of text whose contexts are counted at once, and that are joined with their contexts together.
COUNTED_BYTES = 2 << 20
JOINED_BYTES = 16 << 20
#: A word with at least this fraction of all tokens is frequent, so there are never more of them than its inverse.
FREQUENT = 1 << 20
#: Counted bytes with contexts that are gathered by order together, on average.
GROUPED_KEYS = 500_000
#: Length of the first stretch of a text that is scored with the starting weights; each later one is twice as long.
FIRST_STRETCH = 256
#: Bits of each kind that a context is taken to have seen beforehand.
PRIOR = 0.1
#: Bytes whose predictions are looked up at once, and that are mixed side by side: few enough to stay in a processor's cache.
MIXED_BYTES = 4 << 20
CACHED_BYTES = 1 << 13
_LEAD = b"\n" * max(ORDERS)


def normal_form(text: bytes | None) -> bytes:
    """What the model reads: the words, A-Z lower-cased, with one space between, and an end."""
    return b" ".join((text or b"").lower().split()) + b"\n"


def _context_keys(data: np.ndarray) -> np.ndarray:
    """Every byte after the lead with the longest context before it, as one number whose lowest byte is the last."""
    lead = len(_LEAD)
    keys = np.zeros(len(data) - lead, np.int64)
    for back in range(lead, -1, -1):
        keys <<= 8
        keys |= data[lead - back : len(data) - back]
    return keys


def _of_order(keys, order: int):
    """The keys cut to a context of ``order`` bytes, with the order above them."""
    return keys % (1 << 8 * (order + 1)) + (order << 48)


def _joined(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(_LEAD + _LEAD.join(texts), np.uint8)


def count_contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts' bytes with their longest contexts, and how often each occurs."""
    return np.unique(_context_keys(_joined(texts))[_real_bytes(texts)], return_counts=True)


def contexts_in(texts: list[bytes]) -> np.ndarray:
    """The contexts of all orders that scoring the texts looks up."""
    keys = pd.unique(_context_keys(_joined(texts)))
    return np.concatenate([np.unique(_of_order(keys, order) >> 8) for order in ORDERS])


def _real_bytes(texts: list[bytes]) -> np.ndarray:
    """Places of the texts' own bytes among those after the first lead."""
    lengths = np.array([len(t) for t in texts])
    shift = np.arange(len(texts)) * len(_LEAD)
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


class ContextCounts:
    """Counts by order, context and next byte."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.sums = keys[order], np.concatenate(([0], np.cumsum(n[order], dtype=np.int64)))
        self._known: np.ndarray | None = None

    @classmethod
    def of_rows(cls, rows: pa.Table) -> ContextCounts:
        """From each ``context`` and its ``following`` bytes, each in the lowest byte of its count; rows may be repeated."""
        lists = rows["following"].combine_chunks()
        following = lists.flatten().to_numpy()
        contexts = np.repeat(rows["context"].to_numpy(), pc.list_value_length(lists).to_numpy())
        keys, first = np.unique((contexts << 8) + (following & 255), return_index=True)
        return cls(keys, following[first] >> 8)

    def odds(self, keys: np.ndarray, own: int = 0) -> np.ndarray:
        """Log odds of a 1 at each bit (row) of the last byte of ``keys``, given the context and the bits before.

        ``own`` occurrences of each key don't count.
        """
        before = lambda key: self.sums[np.searchsorted(self.keys, key)]
        out, node = np.empty((8, len(keys)), np.float32), keys >> 8 << 8
        low, high = before(node), before(node + 256)
        for bit in range(8):
            half = 128 >> bit
            middle, is_one = before(node + half), (keys & half) > 0
            out[bit] = np.log((high - middle - own * is_one + PRIOR) / (middle - low - own * ~is_one + PRIOR))
            low, high = np.where(is_one, middle, low), np.where(is_one, high, middle)
            node = node + half * is_one
        return np.clip(out, -8, 8, out=out)

    def known_odds(self, keys: np.ndarray) -> np.ndarray:
        """`odds`, worked out once for all counted keys."""
        if self._known is None:
            self._known = self.odds(self.keys)
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, -1)[at] != keys)
        at[new] = 0
        out = self._known[:, at] if len(self.keys) else np.empty((8, len(keys)), np.float32)
        out[:, new] = self.odds(keys[new])
        return out


def _signs(keys: np.ndarray) -> np.ndarray:
    """1 or -1 for each bit (row) of the last byte of ``keys``: odds times these speak for the bit that is there."""
    return (((keys >> np.arange(7, -1, -1)[:, None]) & 1) * 2 - 1).astype(np.float32)


def text_costs(counts: ContextCounts, start: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Natural-log cost of each text, and its refined weights (text by bit by predictor).

    All texts advance together by stretches, each with weights of its own, so a
    text's cost doesn't depend on its neighbours.
    """
    data = _joined(texts)
    lengths = np.array([len(t) for t in texts])
    firsts = np.concatenate(([0], np.cumsum(lengths + len(_LEAD))[:-1]))
    place, distinct = pd.factorize(_context_keys(data))
    sort = np.argsort(distinct)  # sorted keys are found faster
    signs = _signs(distinct[sort])
    # One row per key, in order of first appearance, so that common ones lie together.
    support = np.empty((len(distinct), len(ORDERS) * 8), np.float32)
    support[sort] = np.concatenate([counts.known_odds(_of_order(distinct[sort], order)) * signs for order in ORDERS]).T
    weights = np.repeat(start[None], len(texts), axis=0)
    seen, cost, low, high = np.full(weights.shape, 4.0), np.zeros(len(texts)), 0, FIRST_STRETCH
    while len(remaining := np.flatnonzero(lengths > low)):
        sizes = np.cumsum(np.minimum(lengths[remaining], high) - low)
        for active in np.split(remaining, np.flatnonzero(np.diff(sizes // CACHED_BYTES)) + 1):
            n = np.minimum(lengths[active], high) - low
            edges = np.concatenate(([0], np.cumsum(n)[:-1]))
            at = place[np.arange(n.sum()) + np.repeat(firsts[active] + low - edges, n)]
            odds = np.ascontiguousarray(support.take(at, axis=0).T).reshape(len(ORDERS), 8, -1)
            now = np.repeat(weights[active].T.astype(np.float32), n, axis=2)
            mixed = np.einsum("kbn,kbn->bn", odds, now)
            np.clip(mixed, -12, 12, out=mixed)
            other = np.exp(-mixed)  # how much likelier the other value of the bit was
            cost[active] += np.add.reduceat(np.log(1 + other), edges, axis=1, dtype=np.float64).sum(axis=0)
            # A quarter of the squares bounds the curvature, so a step never overshoots.
            seen[active] += np.add.reduceat(odds * odds, edges, axis=2).T / 4
            other /= 1 + other
            weights[active] += np.add.reduceat(other * odds, edges, axis=2).T / (len(ORDERS) * seen[active])
        low, high = high, high + 2 * (high - low)
    return cost, weights


#: What the weights are before anything is learned.
EVEN_WEIGHTS = np.full((8, len(ORDERS)), 1.2 / len(ORDERS))


def fit_weights(counts: ContextCounts, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that suit the counted bytes best, as sums to add up with those of other bytes.

    Each byte is judged by the counts of all others. By bit: the curvature at
    the best weights, and its product with them.
    """
    signs, sums = _signs(keys), []
    support = np.stack([counts.odds(_of_order(keys, order), own=1) * signs for order in ORDERS]).astype(np.float64)
    for bit, start in enumerate(EVEN_WEIGHTS):
        odds, weights = support[:, bit], start
        bound = (odds * n) @ odds.T / 4 + np.eye(len(start))
        for _ in range(30):
            other = 1 / (1 + np.exp(weights @ odds))
            weights = weights + np.linalg.solve(bound, odds @ (n * other) - (weights - start))
        other = 1 / (1 + np.exp(weights @ odds))
        curvature = (odds * (n * other * (1 - other))) @ odds.T
        sums.append(np.column_stack([curvature, curvature @ weights]))
    return np.array(sums)


def starting_weights(sums: np.ndarray) -> np.ndarray:
    """The weights that suit all bytes best, from the added sums of `fit_weights`."""
    few = np.eye(len(ORDERS))
    return np.array([np.linalg.solve(s[:, :-1] + few, s[:, -1] + start) for s, start in zip(sums, EVEN_WEIGHTS, strict=True)])


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words, and of bytes after their longest contexts."""
    for batch in batches:
        for _, texts in blocks(batch["text"].tolist(), 16 << 20):
            words, n = np.unique(split_words(texts, NOT_SPACE).hashes.view(np.int64), return_counts=True)
            yield pd.DataFrame({"is_word": True, "key": words, "n": n})
        for _, texts in blocks(batch["text"].tolist(), COUNTED_BYTES):
            keys, n = count_contexts([normal_form(t) for t in texts])
            yield pd.DataFrame({"is_word": False, "key": keys, "n": n})


def _contexts(group: pa.Table) -> pa.Table:
    """The contexts of all orders with their following bytes, and one row with the sums of `fit_weights`.

    A group has all counted bytes after the same shortest context.
    """
    keys, n = group["key"].to_numpy(), group["n"].to_numpy()
    found = [np.unique(_of_order(keys, order), return_inverse=True) for order in ORDERS]
    pairs = np.concatenate([own for own, _ in found])
    times = np.concatenate([np.bincount(place, n, len(own)).astype(np.int64) for own, place in found])
    contexts, first = np.unique(pairs >> 8, return_index=True)  # pairs are in order
    following = pa.ListArray.from_arrays(np.append(first, len(pairs)).astype(np.int32), (times << 8) + (pairs & 255))
    counts, sums = ContextCounts(pairs, times), 0
    for low in range(0, len(keys), GROUPED_KEYS):
        sums = sums + fit_weights(counts, keys[low : low + GROUPED_KEYS], n[low : low + GROUPED_KEYS])
    none = pa.nulls(len(contexts), pa.list_(pa.float64()))
    rows = pa.table({"context": contexts, "following": following, "fit": none})
    return pa.concat_tables([rows, pa.table({"context": pa.nulls(1, pa.int64()), "following": pa.nulls(1, following.type), "fit": pa.array([sums.ravel().tolist()])})])


def _lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The contexts each block of texts needs; a block read in parts may name one again."""
    held, found = None, np.empty(0, np.int64)
    for batch in batches:
        for block, texts in batch.groupby("block")["text"]:
            if block != held and len(found):
                yield pd.DataFrame({"block": held, "context": found})
                found = found[:0]
            held = block
            found = np.unique(np.concatenate([found, *(contexts_in([normal_form(t) for t in own]) for _, own in blocks(texts.tolist(), COUNTED_BYTES))]))
    if len(found):
        yield pd.DataFrame({"block": held, "context": found})


def _block_costs(start):
    def costs(texts: pa.Table, found: pa.Table) -> pa.Table:
        counts = ContextCounts.of_rows(found)
        parts = [text_costs(counts, start.value, [normal_form(t) for t in own])[0] for _, own in blocks(texts["text"].to_pylist(), MIXED_BYTES)]
        return pa.table({"of_text": texts["row"], "cost": np.concatenate([*parts, np.empty(0)])})

    return costs


def score_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs(doc_id, text)``.

    ``score`` is the model's log10 probability of the text in `normal_form`;
    ``base_score`` that of its words and end by smoothed frequency alone. A null
    text is empty: only its end is scored.
    """
    ship_package(spark)
    folder = new_work_dir(spark, "text-scores")
    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].cast("binary").alias("text"))
    training = docs.where(~held_out(F.col("doc_id")))
    parts = training.select("text").mapInPandas(_gather, "is_word boolean, key long, n long")
    parts.groupBy("is_word", "key").agg(F.sum("n").alias("n")).write.partitionBy("is_word").parquet(f"{folder}/counts")
    counts = spark.read.schema("key long, n long, is_word boolean").parquet(f"{folder}/counts")
    longest = counts.where("NOT is_word")
    groups = math.ceil(longest.count() / GROUPED_KEYS)
    group = F.pmod(F.xxhash64(F.shiftright("key", 8) % (1 << 8 * min(ORDERS))), F.lit(max(1, groups)))
    schema = "context long, following array<long>, fit array<double>"
    longest.select("key", "n", group.alias("group")).groupBy("group").applyInArrow(_contexts, schema).write.parquet(f"{folder}/contexts")
    contexts = spark.read.schema(schema).parquet(f"{folder}/contexts")
    fits = contexts.where("fit is not null").select(F.posexplode("fit").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x")).orderBy("place").collect()
    sums = np.array([r["x"] for r in fits]) if fits else np.zeros(8 * len(ORDERS) * (len(ORDERS) + 1))
    start = spark.sparkContext.broadcast(starting_weights(sums.reshape(8, len(ORDERS), len(ORDERS) + 1)))
    contexts = contexts.where("context is not null").drop("fit")

    words = counts.where("is_word").select(F.col("key").alias("word"), F.col("n").alias("c"))
    ends = training.count()
    row = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = row[0] + ends, row[1] + (ends > 0)
    frequent = words.where(F.col("c") * FREQUENT >= max(total, 1)).toPandas().sort_values("word")
    held = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["c"].to_numpy(np.int64)))

    @F.pandas_udf("block long, n_words long, n_frequent long, frequent_sum double, rare array<long>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, c = held.value
        logs = np.log10(np.append(c, 0) + 0.5)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            out = []
            for _, texts in blocks(batch.tolist()):
                size += sum(map(len, texts))
                if size > JOINED_BYTES:
                    block, size = block + 1, 0
                found = split_words(texts, NOT_SPACE)
                hashes = found.hashes.view(np.int64)
                place = np.searchsorted(known, hashes)
                often = np.append(known, 0)[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                running = np.concatenate(([0], np.cumsum(np.where(often, logs[place], 0))))
                rare = np.split(hashes[~often], np.cumsum(sums_by_text(~often, found.bounds))[:-1])
                out.append(pd.DataFrame({
                    "block": block, "n_words": np.diff(found.bounds),
                    "n_frequent": sums_by_text(often, found.bounds), "frequent_sum": running[found.bounds[1:]] - running[found.bounds[:-1]], "rare": rare}))
            yield pd.concat(out)

    # Written, so that the row numbers stay the same whatever is run again.
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", scored(F.col("text")).alias("s")).select("row", "doc_id", "text", "s.*").write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    lookups = texts.select("block", "text").mapInPandas(_lookups, "block long, context long")
    found = lookups.join(contexts, "context")
    costs = texts.select("block", "row", "text").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_block_costs(start), "of_text long, cost double")
    rare = texts.select(F.col("row").alias("of_row"), F.explode("rare").alias("key")).join(words, F.col("key") == F.col("word"), "left")
    sums = rare.groupBy("of_row").agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("c").alias("n_rare"))
    n_tokens, none = F.col("n_words") + 1, F.lit(0)
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    base = F.col("frequent_sum") + F.coalesce("rare_sum", none) + float(np.log10(ends + 0.5)) - n_tokens * share
    return texts.drop("rare", "text").join(costs, F.col("row") == F.col("of_text")).join(sums, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", none) + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (-F.col("cost") / float(np.log(10))).alias("score"))


def text_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``folder``."""
    return score_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"))
