"""Benchmark passages inside training texts, found through an FM-index per shard.

A benchmark item is cut into windows of ten words (a shorter item is one
window). Each batch of documents a task reads is a shard: its words are indexed
and every window is looked up by backward search, located, and the overlapping
hits of a document are merged into spans to remove. Words no window holds can
match nothing, so the index leaves out stretches too short to hold a window.

Benchmark windows travel to the tasks in blocks of bounded size; documents stay
where they are and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.words import ALNUM, blocks, split_words
from shelfrank.session import ship_package

WINDOW = 10
#: Benchmark words held by one block of windows.
BLOCK_WORDS = 500_000
#: Bytes of text a shard's index covers.
SHARD_BYTES = 4 << 20


@dataclass
class Windows:
    """Distinct windows by length, and the items each belongs to."""

    vocabulary: np.ndarray
    patterns: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]


def cut_windows(items: list[tuple[str | None, bytes]]) -> Windows:
    """Windows of benchmark items (id, text). Items without words have none; an item without an id marks words but is not named."""
    words = split_words([text for _, text in items], ALNUM)
    owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for i, (name, _) in enumerate(items):
        own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        width = min(WINDOW, len(own))
        for k in range(len(own) - width + 1 if width else 0):
            owners[width][own[k : k + width].tobytes()].update([] if name is None else [name])
    return Windows(np.unique(words.hashes), {w: np.frombuffer(b"".join(found), np.uint64).reshape(-1, w) for w, found in owners.items()},
                   {w: [sorted(x) for x in found.values()] for w, found in owners.items()})


def _long_enough(usable: np.ndarray, width: int) -> np.ndarray:
    """Words in an unbroken stretch of at least ``width`` usable ones."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], usable.astype(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    enough = ends - starts >= width
    change = np.zeros(len(usable) + 1, np.int64)
    change[starts[enough]] += 1
    change[ends[enough]] -= 1
    return np.cumsum(change[:-1]) > 0


def occurrences(hashes: np.ndarray, bounds: np.ndarray, windows: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, window number, word position) of every window inside one text."""
    place = np.searchsorted(windows.vocabulary, hashes)
    symbol = np.where(windows.vocabulary[np.minimum(place, len(windows.vocabulary) - 1)] == hashes, place + 2, 1)
    # One separator before each text keeps windows from running across texts.
    sequence = np.insert(symbol, bounds[:-1], 1)
    origin = np.insert(np.arange(len(hashes)), bounds[:-1], -1)
    kept = np.zeros(len(sequence), bool)
    for width, patterns in windows.patterns.items():
        used = np.zeros(len(windows.vocabulary) + 2, bool)
        used[np.searchsorted(windows.vocabulary, patterns.ravel()) + 2] = True
        kept |= _long_enough(used[sequence], width)
    after = np.concatenate(([False], kept[:-1]))  # and one separator after each stretch
    sequence, chosen = np.where(kept, sequence, 1), kept | after
    if not kept.any():
        return
    index, origin = FMIndex(sequence[chosen], len(windows.vocabulary) + 2), origin[chosen]
    for width, patterns in windows.patterns.items():
        low, high = index.count(np.searchsorted(windows.vocabulary, patterns) + 2)
        n = high - low
        which = np.repeat(np.arange(len(n)), n)
        suffix = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        yield width, which, origin[index.locate(suffix)]


def find_passages(texts: list[bytes | None], benchmark: list[Windows]) -> pd.DataFrame:
    """Per text: number of words, hit words, item ids found, and merged byte spans to remove."""
    rows = []
    for _, block in blocks(texts, SHARD_BYTES):
        words = split_words(block, ALNUM)
        change, named = np.zeros(len(words.hashes) + 1, np.int64), defaultdict(set)
        for windows in benchmark:
            if not len(windows.vocabulary):
                continue
            for width, which, at in occurrences(words.hashes, words.bounds, windows):
                np.add.at(change, at, 1)
                np.add.at(change, at + width, -1)
                pairs = np.unique(np.column_stack([np.searchsorted(words.bounds, at, "right") - 1, which]), axis=0)
                for text, window in pairs.tolist():
                    named[text].update(windows.items[width][window])
        hit = np.cumsum(change[:-1]) > 0
        for i in range(len(block)):
            low, high = words.bounds[i], words.bounds[i + 1]
            spans: list[int] = []
            if hit[low:high].any():
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[low:high].astype(np.int8), [0]))))
                spans = np.column_stack([words.starts[low + edges[::2]], words.ends[low + edges[1::2] - 1]]).ravel() - words.firsts[i]
            rows.append((high - low, hit[low:high].sum(), sorted(named[i]) if i in named else [], spans))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids", "spans"])


def _benchmark_blocks(spark: SparkSession, benchmark: DataFrame) -> list:
    """Broadcast windows, gathered item by item so that the driver holds one block at a time."""
    out, held, size = [], [], 0
    for row in benchmark.select(benchmark["item_id"].cast("string"), benchmark["text"].cast("binary")).toLocalIterator():
        text = bytes(row[1] or b"")
        if held and size + len(text) > 6 * BLOCK_WORDS:
            out.append(spark.sparkContext.broadcast(cut_windows(held)))
            held, size = [], 0
        held.append((row[0], text))
        size += len(text)
    return out + ([spark.sparkContext.broadcast(cut_windows(held))] if held else [])


def passages_column(spark: SparkSession, benchmark: DataFrame, text: Column) -> Column:
    """Struct column ``n_words, n_hit, item_ids, spans`` of the benchmark passages in a text.

    ``spans`` holds byte offsets, start and end in turn. A null text has no words.
    """
    ship_package(spark)
    held = _benchmark_blocks(spark, benchmark)

    @F.pandas_udf("n_words long, n_hit long, item_ids array<string>, spans array<long>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield find_passages(batch.tolist(), [b.value for b in held])

    return found.asNondeterministic()(text.cast("binary"))


def _without_spans(text: Column, spans: Column) -> Column:
    @F.pandas_udf("string")
    def rest(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for data, cut in zip(texts, cuts, strict=True):
            edges = [0, *cut, len(data)]
            out.append(b" ".join(data[a:b].strip() for a, b in zip(edges[::2], edges[1::2], strict=True)).strip().decode())
        return pd.Series(out, dtype=object)

    return rest(text, spans)


def remove_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    Clean rows stay as they are. A text of which no word remains goes; where an
    ``n_chars`` column holds the length of the text, it follows the cut.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), passages_column(spark, benchmark, docs["text"]).alias("found"))
    hit = F.col("found.n_hit") > 0
    rest = F.when(hit, _without_spans(F.when(hit, F.col("doc.text").cast("binary")).otherwise(F.lit(b"")),
                                      F.when(hit, F.col("found.spans")).otherwise(F.array().cast("array<long>")))).otherwise(F.col("doc.text"))
    rows = rows.where(~hit | (F.col("found.n_hit") < F.col("found.n_words"))).select("doc", hit.alias("hit"), rest.alias("rest"))
    new = {"text": F.col("rest"), "n_chars": F.when(F.col("hit"), F.length("rest")).otherwise(F.col("doc.n_chars"))} if "n_chars" in docs.columns else {"text": F.col("rest")}
    return rows.select(*[new.get(c, F.col("doc").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document of ``folder``."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = docs.select("doc_id", passages_column(spark, benchmark, docs["text"]).alias("f"))
    return found.select("doc_id", "f.n_words", "f.n_hit", F.size("f.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "f.item_ids").cast("binary"), 256).alias("items_sha256"), (F.col("f.n_hit") > 0).alias("contaminated"))
