"""Lexical index and BM25 retrieval.

The index keeps one row of words per product, with the fields the catalog
filters test, a table of document frequencies, and two corpus scalars, N and
the mean document length. Postings ``(term, product_id, tf, doc_len, df)`` take
several times the room and are computed from the words where they are read.

A common term meets a large share of all products, so a search may have to
score nearly every (query, product) pair. Like exact vector search it runs as a
grid: products are hashed into shards and queries into blocks, and one task per
cell counts the queries' terms in its products' words and adds up their weights
in an array over the products.
Only the best k products of a query leave a cell; the scores of all others are
never rows, in memory or on disk.

BM25 follows Robertson and Zaragoza (2009): k1=1.2, b=0.75 and
idf = ln(1 + (N - df + 0.5) / (df + 0.5)). Corpus statistics always come from
the whole catalog, filters or not.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import tokens, utrim
from shelfrank.operators.ranking import CatalogFilter, best_of_shards, first_of_rows, id_order, near_best, shard_of, top_k_per_row
from shelfrank.operators.vector_search import QUERIES_AT_ONCE, cell_pairs, grid_size
from shelfrank.session import broadcast_if_small, default_parallelism, ship_package, written

K1 = 1.2
B = 0.75
# Upper bound on the words of one search cell, on average, and products whose words are parted at once.
MAX_CELL_WORDS = 16_000_000
PRODUCTS_AT_ONCE = 4_096


@dataclass
class TextIndex:
    """One row of words per product, how many products have each term, and the corpus scalars.

    ``documents`` has ``product_id, words, doc_len`` and the fields that the
    catalog filters test; ``words`` holds the tokens in one string, parted by
    spaces. ``frequencies`` has ``term, df``.
    """

    documents: DataFrame
    frequencies: DataFrame
    n_docs: int
    avgdl: float

    @property
    def postings(self) -> DataFrame:
        """``term, product_id, tf, doc_len, df, weight``: a row per term and product, computed when read."""
        found = term_counts(self.documents).join(broadcast_if_small(self.frequencies), "term")
        return found.select("term", "product_id", "tf", "doc_len", "df", self.weight().alias("weight"))

    def weight(self) -> Column:
        """BM25 weight of a row with ``tf``, ``doc_len`` and ``df``."""
        norm_len = F.lit(1.0 - B) + F.lit(B) * F.col("doc_len") / F.lit(self.avgdl if self.avgdl > 0 else 1.0)
        return self.idf() * F.col("tf") * F.lit(K1 + 1.0) / (F.col("tf") + F.lit(K1) * norm_len)

    def idf(self) -> Column:
        return F.log(F.lit(1.0) + (F.lit(float(self.n_docs)) - F.col("df") + 0.5) / (F.col("df") + 0.5))

    def public_postings(self) -> DataFrame:
        return self.postings.select("term", "product_id", "tf", "doc_len", "df")


def document_words(docs: DataFrame, text_col: str) -> DataFrame:
    """The ``documents`` of an index over ``text_col``."""
    found = tokens(F.col(text_col))
    return docs.select(
        "product_id",
        F.array_join(found, " ").alias("words"),
        F.size(found).cast("int").alias("doc_len"),
        F.lower(utrim(F.coalesce(F.col("product_class"), F.lit("")))).alias("class_key")
        if "product_class" in docs.columns
        else F.lit("").alias("class_key"),
        (F.col("average_rating") if "average_rating" in docs.columns else F.lit(0.0)).alias("average_rating"),
        (F.col("review_count") if "review_count" in docs.columns else F.lit(0)).cast("bigint").alias("review_count"),
    )


def count_in(said: str, term: str) -> Column:
    """How often ``term`` stands in the array ``said``."""
    return (F.size(said) - F.size(F.array_remove(F.col(said), F.col(term)))).cast("int")


def term_counts(documents: DataFrame) -> DataFrame:
    """A row per product and ``term`` with its ``tf``, from one row of words per product; the other fields stay."""
    fields = [c for c in documents.columns if c != "words"]
    said = documents.where("doc_len > 0").select(*fields, F.split("words", " ").alias("said"))
    return said.select(*fields, "said", F.explode(F.array_distinct("said")).alias("term")).select(*fields, "term", count_in("said", "term").alias("tf"))


def documents_of_counts(postings: DataFrame) -> DataFrame:
    """The rows of words that `term_counts` gives ``postings`` for."""
    fields = [c for c in postings.columns if c not in ("term", "tf")]
    words = F.flatten(F.collect_list(F.array_repeat(F.col("term"), F.col("tf"))))
    return postings.groupBy(*fields).agg(F.array_join(words, " ").alias("words"))


def pair_scores(pairs: DataFrame, index: TextIndex, qid: str = "query_id") -> DataFrame:
    """``qid, product_id, text_score`` of the pairs that share a term; ``pairs`` has the distinct ``terms`` of each query."""
    said = pairs.select(qid, "product_id", "terms").distinct().join(
        index.documents.where("doc_len > 0").select("product_id", "doc_len", F.split("words", " ").alias("said")), "product_id")
    found = said.select(qid, "product_id", "doc_len", "said", F.explode("terms").alias("term")).select(
        qid, "product_id", "doc_len", "term", count_in("said", "term").alias("tf")).where("tf > 0")
    weighed = found.distinct().join(broadcast_if_small(index.frequencies), "term")
    return weighed.groupBy(qid, "product_id").agg(F.sum(index.weight()).alias("text_score"))


def document_frequencies(documents: DataFrame) -> DataFrame:
    """``term, df``: how many products have each term."""
    terms = documents.where("doc_len > 0").select(F.explode(F.array_distinct(F.split("words", " "))).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def build_text_index(docs: DataFrame, text_col: str = "search_text") -> TextIndex:
    """Words, document frequencies and corpus statistics of ``docs``.

    ``docs`` has one row per product_id (the search index rows). Products
    without tokens count in N with length 0 and have no postings.
    """
    # The words feed the corpus statistics, the frequencies and each search;
    # they are written once so the catalog is read and prepared once.
    return index_of_documents(written(document_words(docs, text_col)))


def index_of_documents(documents: DataFrame) -> TextIndex:
    """The index over written ``documents``."""
    stats = documents.agg(F.count(F.lit(1)).alias("n"), F.avg("doc_len").alias("avgdl")).first()
    return TextIndex(documents, written(document_frequencies(documents)), int(stats["n"] or 0), float(stats["avgdl"] or 0.0))


def query_terms(queries: DataFrame, qid: str = "query_id", text_col: str = "query", extra: list[str] | None = None) -> DataFrame:
    """Distinct tokens of each query, with any filter columns carried along."""
    extra = extra or []
    return queries.select(qid, *extra, F.explode(F.array_distinct(tokens(F.col(text_col)))).alias("term"))


def _score_cell(k: int | str, qid: str, filtered: bool, avgdl: float):
    """The best products of each query among those of one cell, from its query terms and the products' words."""

    def cell(asked: pa.Table, documents: pa.Table) -> pa.Table:
        def numbers(table: pa.Table, column: str) -> np.ndarray:
            return table[column].to_numpy().astype(np.float64)

        keys = asked[qid].combine_chunks().dictionary_encode(null_encoding="encode")
        row_of, n_rows = keys.indices.to_numpy(), len(keys.dictionary)
        first = np.zeros(n_rows, np.int64)
        first[row_of[::-1]] = np.arange(len(row_of))[::-1]
        if filtered:
            classes = documents["class_key"].combine_chunks().dictionary_encode()
            p_class = classes.indices.fill_null(-3).to_numpy()
            f_class = asked["f_class"].combine_chunks()
            any_class = f_class.is_null().to_numpy(zero_copy_only=False)
            f_class = np.where(any_class, CatalogFilter.ANY_CLASS, pc.index_in(f_class, classes.dictionary).fill_null(-2).to_numpy())[first]
            floors = [numbers(asked, c)[first] for c in ("f_min_rating", "f_min_reviews")]
            by_filter, by_class = CatalogFilter.order(f_class, *floors), np.argsort(p_class, kind="stable")
            documents = documents.take(pa.array(by_class))
            rules = CatalogFilter(p_class[by_class], numbers(documents, "average_rating"), numbers(documents, "review_count"),
                                  f_class[by_filter], *[f[by_filter] for f in floors])
            place = np.empty(n_rows, np.int64)
            place[by_filter] = np.arange(n_rows)
            row_of, first = place[row_of], first[by_filter]
        ids = documents["product_id"].combine_chunks()
        n = len(ids)
        groups = rules.groups if filtered else np.array([[0, n]])

        # Postings of the asked terms: sorted by term, then by product.
        codes = asked["term"].combine_chunks().dictionary_encode()
        terms, of_term = codes.dictionary, codes.indices.to_numpy()
        idf = np.empty(len(terms))
        idf[of_term] = numbers(asked, "idf")
        counted = []
        for low in range(0, n, PRODUCTS_AT_ONCE):
            words = pc.split_pattern(documents["words"].slice(low, PRODUCTS_AT_ONCE).combine_chunks(), " ")
            said = pc.index_in(words.flatten(), terms)
            known = said.is_valid().to_numpy(zero_copy_only=False)
            spots = pc.list_parent_indices(words).to_numpy()[known].astype(np.int64) + low
            counted.append(np.unique(said.drop_null().to_numpy().astype(np.int64) * n + spots, return_counts=True))
        spots, tf = (np.concatenate(part) for part in zip(*counted))
        order = np.argsort(spots, kind="stable")
        spots, tf = spots[order], tf[order]
        term, product = np.divmod(spots, n)
        norm_len = (1.0 - B) + B * numbers(documents, "doc_len") / (avgdl if avgdl > 0 else 1.0)
        cost = -idf[term] * tf * (K1 + 1.0) / (tf + K1 * norm_len[product])
        starts = np.searchsorted(term, np.arange(len(terms) + 1))
        short = cost.astype(np.float32)
        # Terms that many products have get a place for every product.
        whole = {}
        for t in np.flatnonzero(np.diff(starts) * 8 > n):
            whole[t] = np.zeros(n, np.float32)
            whole[t][product[starts[t]:starts[t + 1]]] = short[starts[t]:starts[t + 1]]

        by_row = np.argsort(row_of, kind="stable")
        of_term, row_starts = of_term[by_row], np.searchsorted(row_of[by_row], np.arange(n_rows + 1))
        depths = np.full(n_rows, k) if isinstance(k, int) else asked[k].to_numpy()[first]
        highest = np.zeros(len(terms))
        np.maximum.at(highest, term, -cost)
        slack = np.add.reduceat(highest[of_term], row_starts[:-1]) * (np.diff(row_starts) + 1) * 2.0 ** -23
        tie, parts = id_order(ids.to_numpy(zero_copy_only=False)), []
        for s in range(0, n_rows, QUERIES_AT_ONCE):
            e = min(n_rows, s + QUERIES_AT_ONCE)
            at_bounds: dict[int, np.ndarray] = {}

            def from_place(place: int) -> np.ndarray:
                if place not in at_bounds:
                    at_bounds[place] = np.searchsorted(spots, np.arange(len(terms)) * n + place)
                return at_bounds[place]

            def costs_of(rows: np.ndarray, low: int, high: int) -> np.ndarray:
                costs = np.zeros((len(rows), high - low), np.float32)
                begin, end = from_place(low), from_place(high)
                for row, r in zip(costs, rows + s):
                    for t in of_term[row_starts[r]:row_starts[r + 1]]:
                        if t in whole:
                            row += whole[t][low:high]
                        else:
                            row[product[begin[t]:end[t]] - low] += short[begin[t]:end[t]]
                if filtered:
                    rules.exclude(costs, rows + s, low, high)
                return costs

            # Costs are below 0 where a product shares a term with the query.
            rows, cols = near_best(costs_of, groups, rules.visits[s:e] if filtered else None, depths[s:e], slack[s:e], below=0.0)
            counts = row_starts[rows + s + 1] - row_starts[rows + s]
            pair = np.repeat(np.arange(len(rows)), counts)
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
            wanted = of_term[row_starts[rows + s][pair] + nth].astype(np.int64) * n + cols[pair]
            spot = np.minimum(np.searchsorted(spots, wanted), max(len(spots) - 1, 0))
            costs = np.bincount(pair, np.where(spots[spot] == wanted, cost[spot], 0.0), len(rows)) if len(rows) else np.empty(0)
            rows, cols, costs = first_of_rows(rows, cols, costs, tie, depths[s:e])
            names = keys.dictionary if not filtered else keys.dictionary.take(pa.array(by_filter))
            parts.append(pa.table({qid: names.take(pa.array(rows + s)), "product_id": ids.take(pa.array(cols)), "score": -costs}))
        return pa.concat_tables(parts)

    def cell_or_nothing(asked: pa.Table, documents: pa.Table) -> pa.Table:
        if len(asked) and len(documents):
            return cell(asked, documents)
        return pa.table({qid: asked[qid][:0], "product_id": documents["product_id"][:0], "score": np.empty(0)})

    return cell_or_nothing


def text_grid(index: TextIndex, n_queries: int, parallelism: int) -> tuple[int, int]:
    """(blocks, shards) of a search, so that each cell stays under its bounds."""
    blocks, shards = grid_size(n_queries, index.n_docs, parallelism)
    return blocks, max(shards, math.ceil(index.n_docs * index.avgdl / MAX_CELL_WORDS))


def bm25_candidates(
    index: TextIndex,
    queries: DataFrame,
    k: int | str,
    qid: str = "query_id",
    text_col: str = "query",
    per_query_filter: bool = False,
    product_filter: Column | None = None,
) -> DataFrame:
    """(qid, product_id, score): of every cell of products, each query's best ``k`` that share a term with it.

    ``k`` may name a column that holds each query's own.
    """
    spark = queries.sparkSession
    ship_package(spark)
    filters = ["f_class", "f_min_rating", "f_min_reviews"] if per_query_filter else []
    terms = query_terms(queries, qid, text_col, [*filters, *([k] if isinstance(k, str) else [])])
    terms = terms.join(broadcast_if_small(index.frequencies), "term").withColumn("idf", index.idf()).drop("df")
    fields = [F.col("product_id"), F.col("words"), F.col("doc_len")]
    if per_query_filter:
        # Comparisons as in SQL: nothing passes with a null, and NaN is above all numbers.
        rating = F.when(F.isnan("average_rating"), F.lit(float("inf"))).otherwise(F.coalesce("average_rating", F.lit(-1.0)))
        fields += [F.col("class_key"), rating.alias("average_rating"), F.coalesce("review_count", F.lit(-1)).alias("review_count")]
    documents = index.documents.where("doc_len > 0")
    documents = documents if product_filter is None else documents.where(product_filter)
    blocks, shards = text_grid(index, queries.count(), default_parallelism(spark))
    documents = documents.select(*fields, shard_of(shards).alias("shard"),
                                 F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    terms = terms.withColumn("block", F.pmod(F.xxhash64(F.col(qid).cast("string")), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    schema = f"{qid} {queries.schema[qid].dataType.simpleString()}, product_id string, score double"
    return cell_pairs(terms, documents, blocks, shards).applyInArrow(
        _score_cell(k, qid, per_query_filter, index.avgdl), schema)


def text_search(
    index: TextIndex,
    queries: DataFrame,
    k: int = 10,
    qid: str = "query_id",
    text_col: str = "query",
    per_query_filter: bool = False,
    product_filter: Column | None = None,
) -> DataFrame:
    """BM25 top-k per query: (qid, rank, product_id, score)."""
    def search(asked: DataFrame, depth: int) -> DataFrame:
        return bm25_candidates(index, asked, depth, qid, text_col, per_query_filter, product_filter)

    return best_of_shards(search, queries, k, text_grid(index, 1, default_parallelism(queries.sparkSession))[1], qid)


def text_search_per_row_k(
    index: TextIndex, queries: DataFrame, k_max: int, qid: str, text_col: str = "query", per_query_filter: bool = True
) -> DataFrame:
    """BM25 where each query row carries its own ``k``."""
    found = bm25_candidates(index, queries, "k", qid, text_col, per_query_filter)
    found = found.join(queries.select(qid, "k"), qid)
    return top_k_per_row(found, qid, "k", k_max).select(qid, "rank", "product_id", "score")
