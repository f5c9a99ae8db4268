"""Chat conversations as training windows of a bounded number of tokens.

Tokens are those of the byte-level vocabulary. A written turn begins and ends
where pre-tokens do, so the counts of turns add up to that of their window.
Running sums of the turns' token counts choose windows that begin and end with
whole turns. Each window repeats the system turn and a limited stretch of the
turns before it, so the model sees context; only assistant turns that are new
in a window count towards the loss, so each is learned once.

A turn is written ``<|turn|>role<|text|>text<|end|>`` and a line break. Control
strings inside roles and texts get a backslash after their first character
(one more if they already have some), which can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import byte_pairs

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 256

#: What makes a control string after ``<`` or ``[``, in this template and in other common ones.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _written(role: str, text: str) -> tuple[str, str, str]:
    """A turn's text in three parts; the loss can apply to the middle one."""
    return f"<|turn|>{escape(role)}<|text|>", escape(text), "<|end|>\n"


@dataclass
class Window:
    """Formatted text, how many of its first turns repeat earlier ones, and where the loss applies (start, end, start, ...)."""

    text: str = ""
    n_repeated: int = 0
    loss: list[int] = field(default_factory=list)


def _formatted(repeated: list[tuple[str, str]], new: list[tuple[str, str]]) -> Window:
    parts, size, loss = [], 0, []
    for k, (role, text) in enumerate([*repeated, *new]):
        head, body, end = _written(role, text)
        if k >= len(repeated) and role == "assistant":
            loss += [size + len(head), size + len(head) + len(body)]
        parts.append(head + body + end)
        size += len(parts[-1])
    return Window("".join(parts), len(repeated), loss)


def budgeted_windows(turns: Iterable[tuple[str, str]], budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS,
                     encoder: byte_pairs.Encoder | None = None) -> Iterator[Window]:
    """Windows of one conversation's (role, text) turns, in order.

    Every turn is new in exactly one window. A turn that alone exceeds the
    budget gets a window without history. Only the turns of one window are
    held at a time. ``encoder`` defaults to that of the default vocabulary.
    """
    encoder = encoder or byte_pairs.default_encoder()
    system: list[tuple[str, str]] = []
    held, sums, new = [], [0], 0  # turns since the repeated history, their running token counts, the first new one
    room, windows = budget, 0
    for k, turn in enumerate(turns):
        cost = len(encoder.encode("".join(_written(*turn)))) // 4
        if k == 0 and turn[0] == "system":
            system, room = [turn], max(0, budget - cost)
            continue
        if len(held) > new and sums[-1] + cost > room:
            yield _window(system, held, new, windows)
            windows += 1
            # The longest history within its limit that leaves room for this turn.
            begin = bisect_left(sums, sums[-1] - max(0, min(history, room - cost)))
            held, sums = held[begin:], [x - sums[begin] for x in sums[begin:]]
            new = len(held)
        held.append(turn)
        sums.append(sums[-1] + cost)
    if len(held) > new or (system and not windows):
        yield _window(system, held, new, windows)


def _window(system: list, held: list, new: int, number: int) -> Window:
    if number:
        return _formatted(system + held[:new], held[new:])
    return _formatted([], system + held)


def format_conversations(conversations: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS, ranks_path: str | None = None) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss`` for all of ``conversations(conv_id, turn, role, text)``.

    Turns follow each other by ``turn``, null first, then by role and text, and
    repeated rows are turns of their own. A null role or text is empty. Windows
    of a conversation stay together and in order. Turns are sorted on disk and
    read as a stream, so a conversation may be longer than memory. ``ranks_path``
    names the vocabulary that tokens are counted in.
    """
    held = byte_pairs._vocabulary(conversations.sparkSession, ranks_path or byte_pairs.default_ranks_path())

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out, size, encoder = [], 0, byte_pairs._encoder(held.value)
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            for k, w in enumerate(budgeted_windows(((role, text) for _, role, text in turns), budget, history, encoder)):
                out.append((conv_id, k, w.text, w.n_repeated, w.loss))
                size += len(w.text)
                if size > 8_000_000:
                    yield pd.DataFrame(out, columns=names)
                    out, size = [], 0
        encoder.clear()  # workers outlive their tasks
        yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "window", "text", "n_repeated", "loss"]
    c = conversations
    rows = c.select(c["conv_id"].cast("string").alias("conv_id"), c["turn"].alias("turn"),
                    F.coalesce(c["role"], F.lit("")).alias("role"), F.coalesce(c["text"], F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    kind = c.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(windows, "conv_id string, window int, text string, n_repeated int, loss array<int>").withColumn(
        "conv_id", F.col("conv_id").cast(kind))


def read_windows(windows: DataFrame) -> DataFrame:
    """What windows hold, read back from their text: one row per conversation.

    Expects the windows of a conversation together and in order, as
    `format_conversations` gives them. Digests cover every turn once, and all
    text under the loss.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, n_repeated, spans in own:
                chars += len(text)
                for role, said in _TURN.findall(text)[n_repeated:]:
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n_turns += 1
                for start, end in zip(spans[::2], spans[1::2], strict=True):
                    learned = unescape(text[start:end])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=names)
                out = []
        yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = windows.schema["conv_id"].dataType.simpleString()
    found = windows.select(F.col("conv_id").cast("string"), "text", "n_repeated", "loss").mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
