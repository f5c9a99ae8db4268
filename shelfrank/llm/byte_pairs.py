"""Byte-level BPE encoding and decoding of whole texts.

A text is first cut into pre-tokens by the vocabulary's split pattern, and each
pre-token is encoded on its own. Long texts are cut into overlapping chunks
that different tasks split at the same time. A chunk may begin inside a
pre-token, so its first boundaries can be wrong; where a boundary agrees with
the ones reached from the left, all later ones agree as well, and the chunks
are stitched there. Decoding joins the raw bytes of the ids.

Ids are stored as one binary value per text, little-endian unsigned 32-bit
integers: the form training readers use.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ship_package

#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How far beyond its end a pre-token's extent can depend on the text.
LOOK_AHEAD = 3
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: Encoded stretches of text a task remembers before it starts afresh, none longer than this many characters.
REMEMBERED, REMEMBERED_CHARS = 100_000, 40

_SPLIT = regex.compile(SPLIT_PATTERN)
#: A space after anything but white space: a pre-token always ends before it.
_SURE = regex.compile(r"(?<!\s) ")


class Encoder(dict):
    """Ids of stretches of text that begin and end where pre-tokens do, remembered by stretch."""

    def __init__(self, ranks: dict[bytes, int]):
        self.library = tiktoken.Encoding("byte_pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def __missing__(self, stretch: str) -> bytes:
        ids = [i for piece in _SPLIT.findall(stretch) for i in self.library.encode_ordinary(piece)]
        packed = np.array(ids, "<u4").tobytes()
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def encode(self, text: str) -> bytes:
        first, *others = _SURE.split(text)
        return b"".join([self[first], *map(self.__getitem__, [" " + x for x in others])])

    def encode_pieces(self, text: str, ends: np.ndarray) -> bytes:
        """Ids of the pre-tokens of ``text`` that end at ``ends``."""
        starts = [0, *ends[:-1].tolist()]
        return b"".join([self[text[a:b]] for a, b in zip(starts, ends.tolist(), strict=True)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def _encoder(file: bytes) -> Encoder:
    """One encoder per vocabulary and worker, from the contents of a rank file."""
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())})


def chunk_ends(chunk: str, is_last: bool) -> np.ndarray:
    """Ends of the pre-tokens found when reading begins at the chunk's start; those that text beyond it could move are left out."""
    sure = len(chunk) if is_last else len(chunk) - LOOK_AHEAD
    return np.array([e for m in _SPLIT.finditer(chunk) if (e := m.end()) <= sure], np.int64)


def stitch(text: str, found: list[np.ndarray]) -> np.ndarray:
    """Ends of the text's pre-tokens from those each chunk found, as positions in the text.

    Reading goes over to the next chunk at the first end both agree on. Should
    they not agree inside the overlap, the text is read on from the last sure
    end until they do.
    """
    parts, last = [found[0]], int(found[0][-1]) if len(found[0]) else 0
    for later in found[1:]:
        common = np.intersect1d(parts[-1], later)
        if len(common):
            at = int(common[0])
            parts[-1] = parts[-1][parts[-1] <= at]
        else:
            at, more, known = last, [], set(later.tolist())
            while at not in known and at < len(text):
                at = _SPLIT.match(text, at).end()
                more.append(at)
            parts.append(np.array(more, np.int64))
        parts.append(later[later > at])
        last = int(parts[-1][-1]) if len(parts[-1]) else at
    return np.concatenate(parts)


def _encoded_chunks(held):
    """Ids of one long text from its chunks; a repeated row repeats its result."""

    def encoded(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["chunk"] == 0).sum())
        rows = rows.sort_values("chunk").drop_duplicates("chunk")
        text = "".join(x[:CHUNK_CHARS] for x in rows["part"])
        ends = stitch(text, [np.frombuffer(e, np.int64) + k * CHUNK_CHARS for k, e in zip(rows["chunk"], rows["ends"], strict=True)])
        encoder = _encoder(held.value)
        ids = encoder.encode_pieces(text, ends)
        encoder.clear()
        return pd.DataFrame({"doc_id": [rows["doc_id"].iloc[0]] * copies, "token_ids": [ids] * copies, "text_key": [rows["text_key"].iloc[0]] * copies})

    return encoded


def _ends_column(part: Column, is_last: Column) -> Column:
    @F.pandas_udf("binary")
    def ends(parts: pd.Series, lasts: pd.Series) -> pd.Series:
        return pd.Series([chunk_ends(p, x).tobytes() for p, x in zip(parts, lasts, strict=True)], dtype=object)

    return ends(part, is_last)


def _vocabulary(spark: SparkSession, ranks_path: str):
    ship_package(spark)
    with open(ranks_path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, token_ids, text_key`` for every row of ``docs(doc_id, text)``; null and empty texts have no ids.

    ``text_key`` is Spark's 64-bit hash of the text as it came in.
    """
    held = _vocabulary(spark, ranks_path)
    docs = docs.select(docs["doc_id"].alias("doc_id"), docs["text"].alias("text"))

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(held.value)
        for batch in batches:
            yield pd.Series([encoder.encode(t) if t else b"" for t in batch], dtype=object)
        encoder.clear()  # workers outlive their tasks, idle ones too

    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= CHUNK_CHARS).select("doc_id", encoded(F.col("text")).alias("token_ids"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    last = F.floor((F.length("text") - 1) / CHUNK_CHARS).cast("int")
    chunks = docs.where(length > CHUNK_CHARS).select(
        "doc_id", "text", F.xxhash64("text").alias("text_key"), last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    parts = chunks.select("doc_id", "text_key", "chunk", "last",
                          F.substring("text", F.col("chunk") * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS + OVERLAP_CHARS)).alias("part"))
    spread = parts.repartition("doc_id", "text_key", "chunk")
    cut = spread.select("doc_id", "text_key", "chunk", "part", _ends_column(F.col("part"), F.col("chunk") == F.col("last")).alias("ends"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    long = cut.groupBy("doc_id", "text_key").applyInPandas(_encoded_chunks(held), f"doc_id {kind}, token_ids binary, text_key long")
    return short.unionByName(long)


def decoded_column(spark: SparkSession, token_ids: Column, ranks_path: str) -> Column:
    """The bytes that ids stand for."""
    held = _vocabulary(spark, ranks_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_encoder(held.value).decode(ids) for ids in batch], dtype=object)

    return decoded(token_ids)


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def default_encoder() -> Encoder:
    with open(default_ranks_path(), "rb") as file:
        return _encoder(file.read())


def encode_and_check(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id, token_ids, n_tokens, ids_sha256, decoded_sha256, is_exact`` of every text.

    ``is_exact`` says whether the ids decode to the bytes of the text, which is
    compared by hash.
    """
    path = ranks_path or default_ranks_path()
    ids = F.col("token_ids")
    return encode_texts(spark, docs, path).select("doc_id", ids, "text_key", decoded_column(spark, ids, path).alias("decoded")).select(
        "doc_id", ids, (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), (F.xxhash64("decoded") == F.col("text_key")).alias("is_exact"))


def encoding_report(spark: SparkSession, docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every text."""
    return encode_and_check(spark, docs, ranks_path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of ``folder``."""
    return encoding_report(spark, spark.read.parquet(f"{folder}/documents.parquet"))
