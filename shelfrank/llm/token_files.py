"""Token ids in compressed files whose documents can be read one at a time.

Documents are put in ascending id order, encoded, and written as files of
independent Zstandard frames, each holding whole documents. Two things end a
file: a frame that lists its documents, and a seek table in a skippable frame
with every frame's sizes and checksum. A reader fetches those, then
decompresses only the frames it needs; any Zstandard tool can read the rest.

File layout, all numbers little-endian:

* data frames: token ids of consecutive documents, unsigned 16-bit, or 32-bit
  where the vocabulary needs it;
* index frame: number of documents, id width in bytes (two unsigned 32-bit
  numbers), then per document its id (signed 64-bit), a byte that is 1 for a
  null id, its token count and its frame (unsigned 32-bit);
* seek table: magic 0x184D2A5E, size; per frame compressed size, size and the
  low 32 bits of XXH64; number of frames, a byte 0x80, magic 0x8F92EAB1.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.session import new_work_dir, ship_package

END_ID = 1
#: A frame is closed at the first document end beyond this many bytes of ids.
FRAME_BYTES = 1 << 20
#: Encoded words a worker remembers before it starts afresh.
REMEMBERED = 300_000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("n_tokens", "<u4"), ("frame", "<u4")])


class WordEncoder(dict):
    """Ids by word, for tokenizers that never join text across white space.

    A new word goes through the library's normalizer, pre-tokenizer and model
    one after the other, which costs far less than a call for a whole text.
    Only texts that hold the name of an added token, such as an end mark, take
    that call: there the name is one id.
    """

    def __init__(self, file: str):
        self.library = Tokenizer.from_str(file)
        self.width = "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"
        self.folds = "Lowercase" in str(self.library.normalizer)
        self.keeps = self._pieces("ab") == ["ab"]  # plain letters reach the model as they are
        added = self.library.get_added_tokens_decoder().values()
        self.added = [token.content for token in added]
        self.normalizes = any(token.normalized for token in added)  # such names are only found in the normalized text

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        stem = word.rstrip(".,;:!?|#$%&*")
        if stem != word and stem[-1:].isalnum() and len(stem[-1].lower()) == 1:
            ids = self[stem] + self[word[len(stem) :]]  # marks after a letter or digit are encoded on their own
        else:
            plain = self.keeps and word.isascii() and word.isalpha() and word.islower()
            pieces = [word] if plain else self._pieces(word)
            ids = np.array([t.id for piece in pieces for t in self.library.model.tokenize(piece)], self.width).tobytes()
        self[word] = ids
        return ids

    def _pieces(self, word: str) -> list[str]:
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))]

    def encode(self, text: str) -> bytes:
        if self.normalizes or any(name in text for name in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, self.width).tobytes()
        text = text.replace("\n", " ")
        if self.folds and text.isascii():
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split(" ")))


@lru_cache(maxsize=2)
def _encoder(file: str) -> WordEncoder:
    return WordEncoder(file)


class FrameWriter:
    """Writes one file; ``close`` adds the index and the seek table."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.held, self.size, self.table, self.index = [], 0, [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((doc_id or 0, doc_id is None, len(ids) // self.width, len(self.table)))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self._frame(b"".join(self.held))
            self.held, self.size = [], 0

    def _frame(self, data: bytes) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.stream.write(packed)
        self.table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.held:
            self._frame(b"".join(self.held))
        self._frame(struct.pack("<II", len(self.index), self.width) + np.array(self.index, _INDEX).tobytes())
        entries = b"".join(struct.pack("<III", *x) for x in self.table) + struct.pack("<IBI", len(self.table), 0x80, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(entries)) + entries)
        self.stream.close()


class FrameReader:
    """Reads a file's index at once and its frames on request, each checked against its checksum."""

    def __init__(self, path: str):
        files, self.path = FileSystem.from_uri(path)
        self.file = files.open_input_file(self.path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.table, self.starts = table, np.concatenate(([0], np.cumsum(table[:, 0])))
        listed = self.frame(count - 1)
        self.width = struct.unpack("<II", listed[:8])[1]
        self.index = np.frombuffer(listed[8:], _INDEX)

    def frame(self, number: int) -> bytes:
        packed, size, check = self.table[number].tolist()
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[number])), max_output_size=size)
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} of {self.path} is damaged")
        return data

    def documents(self, chosen: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(place in the index, ids) of the chosen documents, or of all, in file order."""
        chosen = np.ones(len(self.index), bool) if chosen is None else chosen
        counts, frames = self.index["n_tokens"].astype(np.int64), self.index["frame"]
        for number in np.unique(frames[chosen]).tolist():
            ids = np.frombuffer(self.frame(number), f"<u{self.width}")
            inside = np.flatnonzero(frames == number)
            ends = np.cumsum(counts[inside])
            for k, end in zip(inside.tolist(), ends.tolist(), strict=True):
                if chosen[k]:
                    yield k, ids[end - counts[k] : end]


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and write them below ``folder``; returns ``part, path, n_tokens`` of each file.

    Files follow each other in ascending document id; null ids come first and
    rows that share an id lie side by side. A null or empty text is its end id
    alone. A task that is run again writes a new file, and only files named in
    the result count.
    """
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        held = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, total = _encoder(held.value), None, 0
        end = np.array([END_ID], encoder.width).tobytes()
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"], strict=True):
                if writer is None:
                    files, local = FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(local), recursive=True)
                    writer = FrameWriter(files.open_output_stream(local, compression=None), len(end))
                ids = (encoder.encode(text) if text else b"") + end
                writer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                total += len(ids) // len(end)
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"part": [part], "path": [path], "n_tokens": [total]})

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    ordered = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    listed = ordered.select(F.col("doc_id").cast("decimal(20,0)").alias("doc_id"), "text").mapInPandas(write, "part long, path string, n_tokens long")
    return spark.createDataFrame(listed.collect(), listed.schema)  # one row per file


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``doc_id, start, token_ids`` of every document in ``files``, as `write_token_files` lists them.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    before, placed = 0, []
    for row in sorted(files.collect(), key=lambda r: r["part"]):
        placed.append((row["path"], before))
        before += row["n_tokens"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                reader, rows, size = FrameReader(path), [], 0
                starts = start + np.concatenate(([0], np.cumsum(reader.index["n_tokens"], dtype=np.int64)))
                for k, ids in reader.documents():
                    own = reader.index[k]
                    rows.append((None if own["is_null"] else int(own["doc_id"]), int(starts[k]), ids.astype("<u4").tobytes()))
                    size += 4 * len(ids)
                    if size > 16 * FRAME_BYTES:
                        yield _rows(rows)
                        rows, size = [], 0
                yield _rows(rows)

    listed = spark.createDataFrame(placed, "path string, start long").repartition(max(1, len(placed)), "path")
    return listed.mapInPandas(read, "doc_id long, start long, token_ids binary")


def _rows(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["doc_id", "start", "token_ids"])
    return found.astype({"doc_id": "Int64"})


def token_file_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents of ``folder`` as token files and describe what is read back.

    ``tokenizer_path`` defaults to the word vocabulary in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(spark, docs, path, new_work_dir(spark, "token-files"))
    ids = F.col("token_ids")
    return read_token_files(spark, files).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
