"""Vector expressions: the hashed stand-in encoder, norms and cosine.

The hashed encoder maps each token occurrence to a bucket given by the first
eight hex digits of the token's MD5, modulo the width, and scales the counts
to unit length. Spark finds the tokens; an Arrow function hashes each distinct
token of a batch once and counts the buckets of all its texts together, so that
wide vectors take hardly more time than narrow ones. It is lexical, not semantic, but it is deterministic and needs no
model files. A real sentence model plugs
in through ``shelfrank.operators.embedding.Encoder``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.functions.text import col_of, tokens

# Width of the stand-in encoder used by the default search index.
H64_DIMS = 64


def hashed_embedding_from_tokens(toks: Column, dims: int = H64_DIMS) -> Column:
    """Unit-length bucket counts of a token array; null when it is empty."""
    texts_at_once = max(1, (1 << 20) // dims)

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def embed(texts: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        said = texts.flatten().dictionary_encode()
        hashes = [hashlib.md5(t, usedforsecurity=False).digest()[:4] for t in said.dictionary.cast(pa.binary()).to_pylist()]
        buckets = np.array([int.from_bytes(h, "big") % dims for h in hashes], np.int64)[said.indices.to_numpy()]
        starts, filled = np.append(0, np.cumsum(sizes)), sizes > 0
        vectors = np.empty((np.count_nonzero(filled), dims), np.float32)
        sizes, starts = sizes[filled], np.append(starts[:-1][filled], starts[-1])
        for low in range(0, len(sizes), texts_at_once):
            own = sizes[low:low + texts_at_once]
            spots = np.repeat(np.arange(len(own)) * dims, own) + buckets[starts[low]:starts[low + len(own)]]
            counts = np.bincount(spots, minlength=len(own) * dims).reshape(-1, dims).astype(np.float64)
            vectors[low:low + len(own)] = counts / np.sqrt((counts * counts).sum(axis=1, keepdims=True))
        ends = np.append(0, np.cumsum(filled) * dims).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(vectors.ravel()), mask=pa.array(~filled))

    # Evaluated once, not again in each filter on the vector.
    return embed.asNondeterministic()(toks)


def hashed_embedding(text, dims: int = H64_DIMS) -> Column:
    """The stand-in encoder applied to a text column."""
    return hashed_embedding_from_tokens(tokens(col_of(text)), dims)


def dot(a, b) -> Column:
    prods = F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda s, v: s + v)


def norm(a) -> Column:
    return F.sqrt(F.aggregate(col_of(a), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))


def cosine_distance(a, b) -> Column:
    """1 - cos(a, b), in double precision."""
    return F.lit(1.0) - dot(a, b) / (norm(a) * norm(b))


def is_zero_vector(a) -> Column:
    return F.forall(col_of(a), lambda x: x == 0)
