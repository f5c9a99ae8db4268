"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cover the same bytes. Each gives a matrix with a row per token
and a column per byte; the product of one with the other's transpose has a cell
for every two tokens that share bytes: a link. Where both tokenizers end a
token at the same byte, the text falls into groups, and the product of the
token-group matrices links all tokens of a group.

Over a corpus, a pair of ids that is linked in many texts is a likely
translation of one vocabulary into the other. Each text's links are rated by
how many texts hold the same pair. A few pairs are in almost every text: pairs
frequent enough to be few (at most `FREQUENT`) go to every task, and all others
meet their counts in a join, where none of them is a hot key.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.byte_pairs import SPLIT_PATTERN
from shelfrank.llm.incidence import Incidence
from shelfrank.llm.words import blocks, sums_by_text
from shelfrank.session import new_work_dir, ship_package

#: A pair of ids is one number: the first id above this many bits, the second below.
PAIR_BITS = 32
#: Texts aligned together, in bytes.
ALIGNED_BYTES = 1 << 19
#: Pairs counted together before they are handed on.
COUNTED_PAIRS = 1 << 21
#: A pair with at least this fraction of all counts is frequent, so there are never more of them than its inverse.
FREQUENT = 1 << 17
_SPACE = "▁"


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Pair:
    """Both tokenizers, with the bytes of every id."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        model, values = json.loads(byte_level_json)["model"], _byte_values()
        ids = {name: k for name, k in model["vocab"].items() if all(c in values for c in name)}
        self.a_bytes = np.full(max(model["vocab"].values()) + 1, b"", object)
        for name, k in ids.items():
            self.a_bytes[k] = bytes(values[c] for c in name)
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of a byte-level vocabulary must follow the order of its merges")
        # An id beyond the bytes and merges is a special token; its name is plain text here.
        ranks = {self.a_bytes[k]: k for k in {*merged, *(k for name, k in ids.items() if len(name) == 1)}}
        self.a = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = np.empty(self.b.vocab_size(), object)
        for k in range(len(self.b_bytes)):
            piece = self.b.id_to_piece(k)
            self.b_bytes[k] = bytes([int(piece[1:-1], 16)]) if self.b.is_byte(k) else piece.replace(_SPACE, " ").encode()
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text; none where the text is empty or either tokenizer doesn't give back its bytes."""
        if text:
            a, b = self.a.encode_to_numpy(" " + text), np.array(self.b.encode(text, num_threads=1), np.uint32)
            data = b" " + text.encode()
            if b"".join(self.a_bytes[a].tolist()) == data == b"".join(self.b_bytes[b].tolist()):
                return a, b
        return np.empty(0, np.uint32), np.empty(0, np.uint32)


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level_json: str, piece_model: bytes) -> Pair:
    """One pair per worker, from the contents of the two files."""
    return Pair(byte_level_json, piece_model)


@dataclass
class Aligned:
    """Tokens of a block of texts and what links them; text ``i`` has the tokens from ``a_bounds[i]`` to ``a_bounds[i + 1]``."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    #: Per text: pairs of tokens in the same group.
    n_shared: np.ndarray


def align(pair: Pair, texts: list[str | None]) -> Aligned:
    """Encode texts and link their tokens."""
    sides = list(zip(*map(pair.encode, texts), strict=True))
    a, b = (np.concatenate(own).astype(np.int64) for own in sides)
    a_bounds, b_bounds = (np.concatenate(([0], np.cumsum([len(ids) for ids in own]))) for own in sides)
    by_a, by_b = Incidence.of_spans(pair.a_sizes[a]), Incidence.of_spans(pair.b_sizes[b])
    parts = [(row, column) for row, column, _ in by_a.times(by_b.transposed())]
    links = tuple(np.concatenate(own) for own in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 2

    both = np.intersect1d(by_a.starts[1:], by_b.starts[1:], assume_unique=True)
    a_group, b_group = np.searchsorted(both, by_a.starts[1:]), np.searchsorted(both, by_b.starts[1:])
    shared = np.zeros(len(a), np.int64)
    for row, _, _ in Incidence.of_labels(a_group, len(both)).times(Incidence.of_labels(b_group, len(both)).transposed()):
        shared += np.bincount(row, minlength=len(a))
    return Aligned(a, b, a_bounds, b_bounds, a_group, b_group, links, sums_by_text(shared, a_bounds))


@lru_cache(maxsize=4)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``n`` as right-aligned digits with a place after them, and which of these are shown."""
    width = len(str(max(n - 1, 0)))
    digits = np.arange(n)[:, None] // 10 ** np.arange(width - 1, -1, -1)
    text = np.concatenate((digits % 10 + ord("0"), np.full((n, 1), ord(","))), axis=1).astype(np.uint8)
    return text, np.concatenate((digits[:, :-1] > 0, np.ones((n, 2), bool)), axis=1)


def group_lists(found: Aligned) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids in order."""
    ids = np.concatenate((found.a, found.b))
    group, is_b = np.concatenate((found.a_group, found.b_group)), np.repeat([0, 1], [len(found.a), len(found.b)])
    order = np.argsort(2 * group + is_b, kind="stable")
    ids, group, is_b = ids[order], group[order], is_b[order]
    text, shown = (table[ids] for table in _decimals(1 << int(ids.max(initial=1)).bit_length()))
    last_b, last_a = np.append(group[1:] != group[:-1], True), np.append(is_b[1:] > is_b[:-1], False)
    text[last_b, -1], text[last_a, -1] = ord(";"), ord("|")
    joined, ends = text[shown].tobytes(), np.concatenate(([0], np.cumsum(shown.sum(axis=1))))
    bounds = ends[found.a_bounds + found.b_bounds].tolist()
    return [joined[low : max(low, high - 1)] for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def linked_pairs(found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each text (see `PAIR_BITS`), how many links each has, and the texts' bounds."""
    row, column = found.links
    text = np.repeat(np.arange(len(found.a_bounds) - 1), np.diff(found.a_bounds))[row]
    keys = (found.a[row] << PAIR_BITS) + found.b[column]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys))), np.searchsorted(text[first], np.arange(len(found.a_bounds)))


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, n_shared_links long, groups string, pairs binary, times binary"


def aligned_rows(pair: Pair, texts: list[str | None]) -> pd.DataFrame:
    """Counts, group list and distinct linked pairs of each text."""
    found = align(pair, texts)
    keys, times, bounds = linked_pairs(found)
    ends = lambda group, at: np.append(-1, group)[at]
    cut = list(zip(bounds[:-1], bounds[1:], strict=True))
    return pd.DataFrame({
        "n_a": np.diff(found.a_bounds), "n_b": np.diff(found.b_bounds), "n_groups": np.diff(ends(found.a_group, found.a_bounds)),
        "n_links": [int(times[low:high].sum()) for low, high in cut], "n_shared_links": found.n_shared, "groups": group_lists(found),
        "pairs": [keys[low:high].astype("<i8").tobytes() for low, high in cut], "times": [times[low:high].astype("<u4").tobytes() for low, high in cut]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts hold each pair, by stretches of rows."""
    for batch in batches:
        for _, held in blocks(batch["pairs"].tolist(), 8 * COUNTED_PAIRS):
            pairs, n = np.unique(np.frombuffer(b"".join(held), "<i8"), return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": n})


def align_texts(spark: SparkSession, docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Alignment of every row of ``docs(doc_id, text)``.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_shared_links``; ``groups``
    as `group_lists` writes them; and the distinct linked ``pairs`` with their
    ``times``, packed. Null and empty texts, and those that one of the
    tokenizers changes, have no tokens. Rows that repeat an id are texts of
    their own.
    """
    ship_package(spark)
    with open(byte_level_path, encoding="utf-8") as a_file, open(piece_path, "rb") as b_file:
        held = spark.sparkContext.broadcast((a_file.read(), b_file.read()))

    @F.pandas_udf(_ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = tokenizer_pair(*held.value)
        for batch in batches:
            yield pd.concat([aligned_rows(pair, [t.decode() for t in own]) for _, own in blocks(batch.tolist(), ALIGNED_BYTES)])

    return docs.select(docs["doc_id"].alias("doc_id"), aligned.asNondeterministic()(docs["text"].cast("binary")).alias("s")).select("doc_id", "s.*")


def rate_links(spark: SparkSession, aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rate the links of each text by the number of texts that hold the same pair of ids.

    Takes rows of `align_texts`, with any other columns. Returns them with
    ``n_best``, the links whose pair is in the most texts of all pairs of its
    first id, and ``count_sum``, the numbers of texts added up over all links,
    in place of the pairs; and the pairs of the corpus as ``pair, n, is_best``.
    """
    folder = new_work_dir(spark, "alignment")
    # Written, so that the row numbers stay the same whatever is run again.
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    counted = texts.select("pairs").mapInPandas(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # An id has no more partners than the other vocabulary has ids.
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", PAIR_BITS)))
    counted.withColumn("is_best", F.col("n") == highest).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = pairs.where(F.col("n") * FREQUENT >= max(total, 1)).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "is_best")))

    @F.pandas_udf("n_best long, count_sum long, rare array<long>, rare_times array<long>")
    def rated(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        often, n, best = (np.append(own, 0) for own in known.value)
        for pairs_of, times_of in batches:
            rows = []
            for own, times in zip(pairs_of, times_of, strict=True):
                own, times = np.frombuffer(own, "<i8"), np.frombuffer(times, "<u4").astype(np.int64)
                at = np.searchsorted(often[:-1], own)
                hit = (often[at] == own) & (at < len(often) - 1)
                rows.append((times[hit & (best[at] > 0)].sum(), (times * n[at])[hit].sum(), own[~hit], times[~hit]))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "rare", "rare_times"])

    texts.withColumn("r", rated.asNondeterministic()("pairs", "times")).drop("pairs", "times").write.parquet(f"{folder}/rated")
    rows = spark.read.parquet(f"{folder}/rated")
    rare = rows.select(F.col("row").alias("of_row"), F.explode(F.arrays_zip("r.rare", "r.rare_times")).alias("x"))
    rare = rare.join(pairs, F.col("x.rare") == F.col("pair")).groupBy("of_row").agg(
        F.sum(F.when(F.col("is_best"), F.col("x.rare_times")).otherwise(0)).alias("rare_best"), F.sum(F.col("x.rare_times") * F.col("n")).alias("rare_sum"))
    added = {"n_best": F.col("r.n_best") + F.coalesce("rare_best", F.lit(0)), "count_sum": F.col("r.count_sum") + F.coalesce("rare_sum", F.lit(0))}
    return rows.join(rare, F.col("row") == F.col("of_row"), "left").withColumns(added).drop("row", "r", *rare.columns), pairs


def alignment_report(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the byte-level and the piece vocabulary over every document of ``folder``.

    ``tokenizers`` is the folder of the vocabulary files; by default the one
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return rate_links(spark, aligned.withColumn("groups_sha256", digest).drop("groups"))[0]
