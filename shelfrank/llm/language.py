"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads windows of a text's bytes forwards and backwards, gives every
byte a probability for each language, and the mean over all bytes of the whole
text is the document's. It is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled windows; labelling runs inside the
Spark tasks, thousands of windows side by side, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.words import blocks
from shelfrank.session import broadcast_if_small, ship_package

#: Labelled windows a language contributes to training, at most about this many.
SAMPLE_PER_LANGUAGE = 2000
TRAIN_BYTES = 64
STEPS = 260
BATCH = 256
HIDDEN = 8
EMBED = 8

#: Bytes read in one go, and windows read side by side, when labelling.
WINDOW_BYTES = 128
LANES = 2048
UNKNOWN = "und"
#: Documents whose best language has a lower mean probability are rejected by `keep_known`.
MIN_SCORE = 0.35


@dataclass
class Network:
    """Weights: byte vectors, one gate matrix per direction, and the output layer.

    Gate rows are update, reset, candidate from the state, candidate from the
    byte; columns are state, byte vector and bias.
    """

    languages: list[str]
    embed: np.ndarray
    gates: list[np.ndarray]
    out: np.ndarray


def _gate_mask() -> np.ndarray:
    """The candidate's two parts see only the state, or only the byte."""
    mask = np.ones((4 * HIDDEN, HIDDEN + EMBED + 1), np.float32)
    mask[2 * HIDDEN : 3 * HIDDEN, HIDDEN : HIDDEN + EMBED] = 0
    mask[3 * HIDDEN :, :HIDDEN] = 0
    return mask


def train(windows: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Train on byte windows with their languages; windows beyond 64 bytes are cut."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    k, n = len(languages), len(windows)
    data = np.frombuffer(b"".join(w[:TRAIN_BYTES].lower().ljust(TRAIN_BYTES, b"\0") for w in windows), np.uint8).reshape(n, TRAIN_BYTES)
    target = np.array([languages.index(x) for x in labels])
    weight = (1 / np.bincount(target, minlength=k))[target]
    mask = _gate_mask()
    params = [
        rng.normal(0, 0.5, (EMBED, 256)).astype(np.float32),
        *(rng.normal(0, 0.25, mask.shape).astype(np.float32) * mask for _ in range(2)),
        rng.normal(0, 0.1, (k, 2 * HIDDEN + 1)).astype(np.float32),
    ]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        pick = rng.choice(n, BATCH, p=weight / weight.sum())
        grads = _gradients(params, data[pick].T, target[pick], mask)
        rate = 0.02 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Network(languages, params[0], params[1:3], params[3])


def _gradients(params: list[np.ndarray], data: np.ndarray, target: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all real bytes; ``data`` is time by lane."""
    embed, *gates, out = params
    steps, lanes = data.shape
    hid, real = HIDDEN, (data > 0).astype(np.float32)
    states, kept = np.zeros((2, steps, hid, lanes), np.float32), [[None] * steps, [None] * steps]
    for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        h = np.zeros((hid, lanes), np.float32)
        for t in order:
            seen = np.concatenate([h, embed[:, data[t]], np.ones((1, lanes), np.float32)])
            a = gates[way] @ seen
            a[: 2 * hid] = 0.5 * np.tanh(0.5 * a[: 2 * hid]) + 0.5
            z, r, from_state = a[:hid], a[hid : 2 * hid], a[2 * hid : 3 * hid]
            c = np.tanh(a[3 * hid :] + r * from_state)
            kept[way][t] = (seen, z, r, from_state, c)
            h = c + z * (h - c)
            states[way, t] = h
    both = np.concatenate([states[0], states[1], np.ones((steps, 1, lanes), np.float32)], axis=1)
    logits = out @ both
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[:, target, np.arange(lanes)] -= 1
    p *= real[:, None] / max(real.sum(), 1)
    d_out = np.einsum("tkl,tsl->ks", p, both, optimize=True)
    d_both = out.T @ p
    d_embed, d_gates = np.zeros_like(embed), []
    for way, order in enumerate((range(steps - 1, -1, -1), range(steps))):
        total, back = np.zeros_like(gates[way]), np.zeros((hid, lanes), np.float32)
        for t in order:
            seen, z, r, from_state, c = kept[way][t]
            back = back + d_both[t, way * hid : (way + 1) * hid]
            d_c = back * (1 - z) * (1 - c * c)
            d_a = np.concatenate([back * (seen[:hid] - c) * z * (1 - z), d_c * from_state * r * (1 - r), d_c * r, d_c])
            total += d_a @ seen.T
            d_seen = gates[way].T @ d_a
            back = back * z + d_seen[:hid]
            for e in range(EMBED):
                d_embed[e] += np.bincount(data[t], d_seen[hid + e], 256)
        d_gates.append(total * mask)
    return [d_embed, *d_gates, d_out]


def byte_probabilities(net: Network, data: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte: time by language by lane."""
    steps, lanes = data.shape
    hid, k = HIDDEN, len(net.languages)
    logits = np.empty((steps, k, lanes), np.float32)
    logits[:] = net.out[:, -1:]
    seen, a = np.empty((hid + EMBED + 1, lanes), np.float32), np.empty((4 * hid, lanes), np.float32)
    for way, order in enumerate((range(steps), range(steps - 1, -1, -1))):
        gate = net.gates[way].copy()
        gate[: 2 * hid] *= 0.5  # the logistic function as a scaled tanh
        head = np.ascontiguousarray(net.out[:, way * hid : (way + 1) * hid])
        seen[:] = 1
        seen[:hid] = 0
        h, sigma, reset, from_state, c = seen[:hid], a[: 2 * hid], a[hid : 2 * hid], a[2 * hid : 3 * hid], a[3 * hid :]
        for t in order:
            np.take(net.embed, data[t], axis=1, out=seen[hid : hid + EMBED], mode="clip")
            np.matmul(gate, seen, out=a)
            np.tanh(sigma, out=sigma)
            sigma *= 0.5
            sigma += 0.5
            from_state *= reset
            c += from_state
            np.tanh(c, out=c)
            h -= c
            h *= a[:hid]
            h += c
            logits[t] += head @ h
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def document_probabilities(net: Network, texts: list[bytes | None]) -> np.ndarray:
    """Mean over the bytes of each whole text; zeros for null and empty texts."""
    out = []
    for _, block in blocks(texts):
        block = [t.replace(b"\0", b" ").lower() for t in block]
        counts = np.array([-(-len(t) // WINDOW_BYTES) for t in block])
        joined = b"".join(t.ljust(int(c) * WINDOW_BYTES, b"\0") for t, c in zip(block, counts, strict=True))
        windows = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW_BYTES)
        sums = np.zeros((len(windows) + 1, len(net.languages)))
        for low in range(0, len(windows), LANES):
            data = np.ascontiguousarray(windows[low : low + LANES].T)
            p = byte_probabilities(net, data)
            p *= (data > 0)[:, None]
            sums[low + 1 : low + 1 + data.shape[1]] = p.sum(axis=0).T
        running, ends = np.cumsum(sums, axis=0), np.concatenate(([0], np.cumsum(counts)))
        lengths = np.maximum([len(t) for t in block], 1)
        out.append((running[ends[1:]] - running[ends[:-1]]) / lengths[:, None])
    return np.concatenate(out) if out else np.zeros((0, len(net.languages)))


def fit_languages(labelled: DataFrame) -> Network | None:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang); null if nothing has a language and a letter.

    About `SAMPLE_PER_LANGUAGE` rows of each language are drawn by a hash of
    the id, one short passage from anywhere in each text.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy(F.col("lang").alias("of_lang")).agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    spare = F.greatest(F.length("text") - TRAIN_BYTES, F.lit(1))
    begin = (F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit(2)), spare)).cast("int")
    windows = rows.select("lang", draw.alias("draw"), F.substring("text", begin, F.lit(TRAIN_BYTES)).cast("binary").alias("window"))
    drawn = windows.join(broadcast_if_small(sizes), F.col("lang") == F.col("of_lang")).where(F.col("draw") * F.col("n") < SAMPLE_PER_LANGUAGE)
    sample = sorted((r["lang"], bytes(r["window"])) for r in drawn.select("lang", "window").collect())
    return train([w for _, w in sample], [x for x, _ in sample]) if sample else None


def language_column(net: Network | None, text: Column) -> Column:
    """Struct column ``lang_pred, score`` of whole texts; `und` and 0 without a letter."""
    if net is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = document_probabilities(net, batch.tolist())
            yield pd.DataFrame({"lang_pred": np.array(net.languages, object)[p.argmax(axis=1)], "score": p.max(axis=1).clip(0, 1)})

    found = predicted.asNondeterministic()(text.cast("binary"))  # evaluated once, not again in each filter
    silent = text.isNull() | ~text.rlike(r"\p{L}")
    return F.struct(F.when(silent, UNKNOWN).otherwise(found["lang_pred"]).alias("lang_pred"),
                    F.when(silent, 0.0).otherwise(found["score"]).alias("score"))


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of a row) and ``found`` (``lang_pred, score``) for every row of ``docs``.

    Learns from ``doc_id, text, lang`` of the rows not held out; predictions
    see only the text. Null texts and texts without a letter are `und`.
    """
    ship_package(spark)
    net = fit_languages(docs.select(docs["doc_id"], docs["text"], docs["lang"]).where(~held_out(docs["doc_id"])))
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), language_column(net, docs["text"]).alias("found"))


def keep_known(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in a recognised language, with the columns of ``docs``."""
    known = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_SCORE)
    return identify_languages(spark, docs).where(known).select("doc.*")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return identify_languages(spark, docs).select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "found.lang_pred", "found.score")
