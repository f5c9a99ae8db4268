"""Texts rearranged for fill-in-the-middle training, without copying them piece by piece.

Each text is a piece table: a list of descriptors over two buffers that never
change, the text and the marks. Cutting a text splits a descriptor, an
arrangement permutes the descriptors, and the inverse permutation restores
their order. Bytes are read once, when a table is streamed into a digest or
into its output.

A text is cut between lines, at two places drawn from a hash of its id, into
prefix, middle and suffix. The middle always comes last, so that a model learns
to write it from both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ship_package

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = b"<P>", b"<S>", b"<M>"
MARKS = PREFIX_MARK + SUFFIX_MARK + MIDDLE_MARK
PLAIN = "plain"
#: Output order of prefix, middle, suffix and the three marks, which follow them in a cut text.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_TEXT, _MARKS = 0, 1


class PieceTable:
    """A document as descriptors ``(buffer, start, end)``, in reading order."""

    def __init__(self, text: bytes):
        self.buffers = (memoryview(text), memoryview(MARKS))
        self.pieces = [(_TEXT, 0, len(text))]

    def cut(self, piece: int, at: int) -> None:
        """Split a descriptor ``at`` bytes after its start."""
        buffer, start, end = self.pieces[piece]
        self.pieces[piece : piece + 1] = [(buffer, start, start + at), (buffer, start + at, end)]

    def add_marks(self) -> None:
        self.pieces += [(_MARKS, k, k + 3) for k in (0, 3, 6)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[k] for k in order]

    def restore(self, order: Sequence[int]) -> None:
        """Undo `arrange` by the same order."""
        self.arrange(np.argsort(order).tolist())

    def stream(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def has_mark(text: bytes) -> bool:
    return any(mark in text for mark in (PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK))


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def n_chars(text: memoryview) -> int:
    """Code points of UTF-8 text: every byte but those that continue one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(seed: str, doc_id: str | None) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id or ''}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def rearranged(text: bytes, drawn: list[int], rate_percent: int, spm_percent: int) -> tuple[PieceTable, int, str]:
    """The text's piece table in output order, its number of lines and its form."""
    table, ends = PieceTable(text), line_ends(text)
    n = len(ends)
    if not text or drawn[2] % 100 >= rate_percent or has_mark(text):
        return table, n, PLAIN
    form = "spm" if drawn[3] % 100 < spm_percent else "psm"
    low, high = sorted((drawn[0] % (n + 1), drawn[1] % (n + 1)))
    first, second = (int(ends[k - 1]) if k else 0 for k in (low, high))
    table.cut(0, first)
    table.cut(1, second - first)
    table.add_marks()
    table.arrange(ARRANGEMENTS[form])
    return table, n, form


def restored(output: bytes, form: str) -> PieceTable:
    """The piece table of the text that an output of this form was made from."""
    table = PieceTable(output)
    if form == PLAIN:
        return table
    order, edges = ARRANGEMENTS[form], []
    for k in order[::2]:  # marks and texts take turns, a mark first
        start = output.index(MARKS[3 * (k - 3) : 3 * (k - 2)], edges[-1] if edges else 0)
        edges += [start, start + 3]
    table.pieces = [(_TEXT, start, end) for start, end in pairwise([*edges, len(output)])]
    table.restore(order)
    table.pieces = table.pieces[:3]
    return table


def fill_in_middle(spark: SparkSession, docs: DataFrame, rate_percent: int = 100, spm_percent: int = 50, seed: str = "7") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output, output_sha256`` for every row of ``docs(doc_id, text)``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, with null lengths. Plain are empty
    texts, texts that contain a mark, and all but ``rate_percent`` of the
    others. A null text is empty, a null id draws like an empty one, and rows
    that repeat an id are cut by the same draws.
    """
    ship_package(spark)

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    def made(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts, strict=True):
                table, n, form = rearranged(text or b"", draws(seed, doc_id), rate_percent, spm_percent)
                prefix = middle = None
                if form != PLAIN:
                    parts = list(table.stream())
                    prefix, middle = (n_chars(parts[ARRANGEMENTS[form].index(k)]) for k in (0, 1))
                rows.append((n, form, prefix, middle, b"".join(table.stream()), table.sha256()))
            out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    found = docs.select(docs["doc_id"].alias("doc_id"), made.asNondeterministic()(docs["doc_id"].cast("string"), docs["text"].cast("binary")).alias("made"))
    return found.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", F.col("made.output").cast("string").alias("output"), "made.output_sha256")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of `fill_in_middle` was made from."""

    @F.pandas_udf("binary")
    def undone(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for outputs, forms in batches:
            yield pd.Series([b"".join(restored(o, f).stream()) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return undone(output.cast("binary"), form).cast("string")


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document of ``folder`` and restore it from the output."""
    made = fill_in_middle(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    back = F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", back)
