"""Jobs over a folder of parquet tables.

Each job takes a session and the folder holding the tables (``products``,
``search_queries``, ``judgments``, ``search_requests``, ``search_runs``,
``query_log``, ``product_feed``, ``embedding_cache``, ``index_configs``) and
returns a DataFrame. Jobs that persist tables write them below a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.text import clean_query, is_blank, utrim
from shelfrank.functions.vectors import hashed_embedding
from shelfrank.operators import ann
from shelfrank.operators import catalog as cat
from shelfrank.operators import display, embedding, fusion, index_build, learned_ranking, metrics, product_classes, sampling, significance
from shelfrank.operators.requests import normalize_requests
from shelfrank.operators.text_index import TextIndex, build_text_index, text_search
from shelfrank.operators.vector_search import product_side, vector_search
from shelfrank.plans import monitoring, replay, reports, stored_index, study, updatable_index
from shelfrank.plans import search as search_plan
from shelfrank.session import broadcast_if_small, cut_lineage, new_work_dir, written
from shelfrank.sources import catalog_files as files
from shelfrank.sources import storage
from shelfrank.sources.tables import read_products, read_table, spread, table_path
from shelfrank.streaming import feed as feed_ops
from shelfrank.streaming import latency as latency_stream

# What the catalog filters of a search read.
FILTER_COLUMNS = ["product_class", "average_rating", "review_count"]
# What a hybrid search reads.
SEARCH_COLUMNS = [*FILTER_COLUMNS, "search_text", "embedding"]
HIT_COLUMNS = ["query_id", "rank", "product_id", "score"]
# Separates the index name from the method in the study's run ids.
RUN_TAG = "::"


# ---------------------------------------------------------------- inputs


def load_catalog(spark: SparkSession, base: str, keep_position: bool = False) -> DataFrame:
    return cat.prepare_catalog(read_products(spark, base), keep_position=keep_position)


def load_index(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The search index rows; with ``columns`` only those are read, beside the id."""
    return cat.index_rows(read_products(spark, base), columns=columns)


def load_queries(spark: SparkSession, base: str) -> DataFrame:
    return cat.prepare_queries(read_table(spark, base, "search_queries"))


def load_queries_with_class(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "search_queries")
    q = cat.prepare_queries(raw.select("query_id", "query"))
    cls = raw.select(utrim("query_id").alias("query_id"), utrim(F.coalesce("query_class", F.lit(""))).alias("qc"))
    return q.join(cls, "query_id").select(
        "query_id", "query", F.when(F.col("qc") != "", F.lower("qc")).alias("f_class"),
        F.lit(0.0).alias("f_min_rating"), F.lit(0).cast("bigint").alias("f_min_reviews"))


def load_judgments(spark: SparkSession, base: str) -> DataFrame:
    return cat.prepare_judgments(read_table(spark, base, "judgments"))


def load_qrels(spark: SparkSession, base: str) -> DataFrame:
    return cat.dedupe_qrels(load_judgments(spark, base))


def load_runs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_runs")


def judged_queries(spark: SparkSession, base: str) -> DataFrame:
    return cat.judged_queries(load_queries(spark, base), load_qrels(spark, base))


def query_vectors(queries: DataFrame, qid: str = "query_id", text_col: str = "query", dims: int = 64) -> DataFrame:
    """Queries with their stand-in vectors; queries without tokens drop out."""
    return queries.select(qid, hashed_embedding(F.col(text_col), dims).alias("qvec")).where(F.col("qvec").isNotNull())


# ---------------------------------------------------------------- preparation


def prepare_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed catalog rows with search text, written as the catalog table."""
    table = f"{new_work_dir(spark, 'catalog')}/catalog"
    storage.commit_table(load_catalog(spark, base), table)
    return storage.read_committed(spark, table)


def prepare_queries_job(spark: SparkSession, base: str) -> DataFrame:
    table = f"{new_work_dir(spark, 'queries')}/queries"
    storage.commit_table(load_queries(spark, base), table)
    return storage.read_committed(spark, table)


def prepare_judgments_job(spark: SparkSession, base: str) -> DataFrame:
    table = f"{new_work_dir(spark, 'judgments')}/judgments"
    storage.commit_table(load_judgments(spark, base), table)
    return storage.read_committed(spark, table)


def dataset_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return cat.dataset_summary(load_catalog(spark, base), load_queries(spark, base), load_judgments(spark, base))


def dedupe_qrels_job(spark: SparkSession, base: str) -> DataFrame:
    return load_qrels(spark, base).select("query_id", "product_id", "grade", "id")


def validate_products_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows needing attention, written next to the catalog table."""
    root = new_work_dir(spark, "catalog-checks")
    raw = read_products(spark, base)
    storage.commit_table(cat.prepare_catalog(raw), f"{root}/catalog")
    storage.commit_table(cat.validate_products(raw), f"{root}/catalog_report")
    return storage.read_committed(spark, f"{root}/catalog_report")


def validate_judgments_job(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined judgment rows with one reason each; kept rows written too."""
    root = new_work_dir(spark, "judgment-checks")
    rejected, kept = cat.validate_judgments(read_table(spark, base, "judgments"), load_queries(spark, base),
                                            load_catalog(spark, base))
    storage.commit_table(rejected, f"{root}/quarantine")
    storage.commit_table(kept, f"{root}/judgments")
    return storage.read_committed(spark, f"{root}/quarantine")


def fill_missing_classes_job(spark: SparkSession, base: str) -> DataFrame:
    """Classes for products that have none, learned from those that have one.

    The catalog with the classes filled in, and the accuracy per class on
    products whose class was hidden from the model, are written beside.
    """
    root = new_work_dir(spark, "classes")
    catalog = cut_lineage(cat.latest_per_product(load_catalog(spark, base, keep_position=True)))
    missing = catalog.where(is_blank("product_class"))
    storage.commit_table(product_classes.predict(missing, product_classes.learn(catalog)), f"{root}/classes")
    filled = storage.read_committed(spark, f"{root}/classes")
    storage.commit_table(product_classes.fill_classes(catalog, filled), f"{root}/catalog")
    storage.commit_table(product_classes.hidden_accuracy(catalog), f"{root}/accuracy")
    return filled


# ---------------------------------------------------------------- sampling


def select_judged_queries_job(spark: SparkSession, base: str) -> DataFrame:
    return sampling.select_judged_queries(load_queries(spark, base), load_judgments(spark, base), 24)


def build_judged_sample(spark: SparkSession, base: str, root: str, n_queries: int = 24, budget: int = 600,
                        force: bool = False) -> DataFrame:
    """The judged sample under ``root``: three tables, skipped when complete."""
    tables = [f"{root}/{t}" for t in ("products", "queries", "judgments")]
    if force or not all(storage.is_committed(spark, t) for t in tables):
        catalog = load_catalog(spark, base)
        judgments = load_judgments(spark, base)
        selected = cut_lineage(sampling.select_judged_queries(load_queries(spark, base), judgments, n_queries))
        ids = catalog.select("product_id").distinct()
        taken = cut_lineage(sampling.round_robin_products(selected, judgments, ids, budget))
        chosen = taken.unionByName(sampling.fill_products(taken, ids, budget))
        products = cat.latest_per_product(load_catalog(spark, base, keep_position=True)).join(
            chosen.select("product_id"), "product_id", "left_semi")
        kept_j = judgments.join(selected.select("query_id"), "query_id", "left_semi").join(
            chosen.select("product_id"), "product_id", "left_semi")
        storage.commit_table(products, tables[0])
        storage.commit_table(selected, tables[1])
        storage.commit_table(kept_j, tables[2])
    products, selected, kept_j = (storage.read_committed(spark, t) for t in tables)
    return sampling.sample_tables(selected, products, kept_j)


def build_judged_sample_job(spark: SparkSession, base: str) -> DataFrame:
    return build_judged_sample(spark, base, new_work_dir(spark, "sample"))


def sample_products_by_rank_job(spark: SparkSession, base: str) -> DataFrame:
    judgments = load_judgments(spark, base)
    selected = sampling.select_judged_queries(load_queries(spark, base), judgments, 24)
    ids = load_catalog(spark, base).select("product_id").distinct()
    return sampling.products_by_rank(selected, judgments, ids, 600)


def build_full_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """Every product and judged query; judgments restricted to both."""
    _, _, kept = full_dataset(load_catalog(spark, base), load_queries(spark, base), load_judgments(spark, base), new_work_dir(spark, "full"))
    return kept.select("id", "query_id", "product_id", "grade")


def full_dataset(catalog: DataFrame, queries: DataFrame, judgments: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products, judged queries and their judgments, written below ``root`` and read from there."""
    spark = catalog.sparkSession
    storage.commit_table(catalog, f"{root}/products")
    products = storage.read_committed(spark, f"{root}/products")
    kept = judgments.join(products.select("product_id").distinct(), "product_id", "left_semi").join(
        queries.select("query_id"), "query_id", "left_semi")
    storage.commit_table(kept, f"{root}/judgments")
    kept = storage.read_committed(spark, f"{root}/judgments")
    storage.commit_table(queries.join(kept.select("query_id").distinct(), "query_id", "left_semi"), f"{root}/queries")
    return products, storage.read_committed(spark, f"{root}/queries"), kept


def import_raw_files(spark: SparkSession, products: str, queries: str, labels: str) -> DataFrame:
    """The full data set from the paths of the three raw tab-separated files.

    Writes the three tables and returns their rows as ``kind, query_id,
    product_id, grade, text``.
    """
    catalog, judged, kept = full_dataset(
        cat.prepare_catalog(files.read_products_tsv(spark, products)), cat.prepare_queries(files.read_queries_tsv(spark, queries)),
        cat.prepare_judgments(files.read_labels_tsv(spark, labels)), new_work_dir(spark, "import"))
    rows = [catalog.select(F.lit("product").alias("kind"), "product_id", F.col("search_text").alias("text")),
            judged.select(F.lit("query").alias("kind"), "query_id", F.col("query").alias("text")),
            kept.select(F.lit("judgment").alias("kind"), "query_id", "product_id", "grade")]
    out = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    return out.select("kind", "query_id", "product_id", "grade", "text")


# ---------------------------------------------------------------- files


def export_corpus_jsonl_job(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'corpus')}/corpus.jsonl"
    files.write_corpus_jsonl(load_catalog(spark, base), path)
    return files.read_corpus_jsonl(spark, path)


def export_trec_qrels_job(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'qrels')}/qrels.txt"
    files.write_trec_qrels(load_judgments(spark, base), path)
    return files.read_trec_qrels(spark, path, strict=True)


def write_queries_tsv_job(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'queries-tsv')}/queries.tsv"
    files.write_queries_tsv(load_queries(spark, base), path)
    return files.read_queries_lines(spark, path)


def export_judged_set_job(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'judged')}/judged.jsonl"
    judged = files.judged_set(load_queries(spark, base), load_qrels(spark, base))
    files.write_judged_set(judged, path)
    return spark.read.schema("query_id string, query string, grades map<string,int>").json(path)


# ---------------------------------------------------------------- embedding and indexes


def embed_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in vectors per product, written keyed by product_id."""
    root = new_work_dir(spark, "vectors")
    vectors = load_index(spark, base, ["embedding"])
    storage.commit_table(vectors, f"{root}/vectors")
    out = storage.read_committed(spark, f"{root}/vectors")
    skipped = out.where(F.col("embedding").isNull()).count()
    storage.write_text(spark, f"{root}/skipped.txt", str(skipped))
    return out


def embed_catalog_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Vectors of every indexed product and prepared query from the sentence model in ``sentence_model``."""
    encoder = embedding.OnnxSentenceEncoder.from_table(read_table(spark, base, "sentence_model"))
    texts = load_index(spark, base, ["search_text"]).select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("search_text").alias("text"))
    texts = texts.unionByName(load_queries(spark, base).select(F.lit("query").alias("kind"), F.col("query_id").alias("id"), F.col("query").alias("text")))
    table = f"{new_work_dir(spark, 'model-vectors')}/vectors"
    storage.commit_table(spread(texts).select("kind", "id", encoder.column(F.col("text")).alias("embedding")), table, info={"model": encoder.name})
    return storage.read_committed(spark, table)


def _cache_table(spark: SparkSession, base: str, root: str) -> str:
    """A cache table seeded from the given cache rows, appendable under ``root``."""
    table = f"{root}/embedding_cache"
    if not storage.is_committed(spark, table):
        storage.commit_table(read_table(spark, base, "embedding_cache"), table)
    return table


def embed_with_cache(spark: SparkSession, base: str, root: str, model: str = embedding.DEFAULT_MODEL) -> DataFrame:
    """Distinct catalog texts embedded through the cache; new pairs appended."""
    table = _cache_table(spark, base, root)
    texts = load_index(spark, base, ["search_text"]).select(F.col("search_text").alias("text"))
    done = f"{root}/embedded"
    if not storage.is_committed(spark, done):
        emb = embedding.embed_texts_cached(texts, storage.read_committed(spark, table), embedding.encoder_for(model))
        storage.commit_table(emb, done)
    # The cache names the result it has taken in, so a rerun after a stop
    # between the two writes still adds the new vectors, and adds them once.
    if storage.latest_commit(spark, table).get("added") != done:
        storage.append_table(embedding.new_cache_rows(storage.read_committed(spark, done)), table, info={"added": done})
    return storage.read_committed(spark, done).select("content_hash", "model", "source", "embedding")


def embed_with_cache_job(spark: SparkSession, base: str) -> DataFrame:
    return embed_with_cache(spark, base, new_work_dir(spark, "embed-cache"))


def embed_queries_cached_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "embed-queries")
    table = _cache_table(spark, base, root)
    queries = load_queries(spark, base)
    emb = cut_lineage(embedding.embed_texts_cached(queries.select(F.col("query").alias("text")),
                                                   storage.read_committed(spark, table),
                                                   embedding.encoder_for(embedding.DEFAULT_MODEL)))
    storage.append_table(embedding.new_cache_rows(emb), table)
    q = queries.select("query_id", F.sha2("query", 256).alias("content_hash"))
    return q.join(emb.select("content_hash", "source", "embedding"), "content_hash").select(
        "query_id", "content_hash", "source", "embedding")


def compact_embedding_cache_job(spark: SparkSession, base: str) -> DataFrame:
    """The cache collapsed to its newest vector per pair, committed as a new version."""
    root = new_work_dir(spark, "cache-compact")
    table = _cache_table(spark, base, root)
    compacted = embedding.compact_cache(storage.read_committed(spark, table))
    storage.commit_table(compacted, table)
    return storage.read_committed(spark, table).select("content_hash", "model", "embedding", "created_at", "zero")


def quantize_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "codes")
    vecs = embedding.compact_cache(read_table(spark, base, "embedding_cache")).where(F.col("zero") == 0)
    vecs = cut_lineage(vecs.select("content_hash", "model", "embedding"))
    cents = embedding.centres(vecs)
    storage.commit_table(cents, f"{root}/centres")
    codes = embedding.quantize(vecs, storage.read_committed(spark, f"{root}/centres"))
    storage.commit_table(codes.select("content_hash", "model", "lo", "hi", "codes"), f"{root}/codes")
    return storage.read_committed(spark, f"{root}/codes")


def vector_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return embedding.vector_audit(read_table(spark, base, "embedding_cache"), read_table(spark, base, "index_configs"))


def build_text_index_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "text-index")
    ti = build_text_index(load_index(spark, base, ["search_text", *FILTER_COLUMNS]))
    storage.commit_table(ti.public_postings(), f"{root}/postings")
    stats = spark.createDataFrame([(ti.n_docs, ti.avgdl)], "n_docs bigint, avgdl double")
    storage.commit_table(stats, f"{root}/corpus_stats")
    return storage.read_committed(spark, f"{root}/postings")


def ensure_index_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "index")
    return index_build.ensure_index(read_products(spark, base), root).select(*cat.INDEX_COLUMNS)


def build_index_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "index-matrix")
    configs = index_build.read_configs(read_table(spark, base, "index_configs"))
    return index_build.build_index_matrix(read_products(spark, base), configs, root)


def index_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return index_build.index_stats(load_index(spark, base), read_table(spark, base, "index_configs"))


def index_memory_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Measured size of each configured index, which is built for it."""
    root = new_work_dir(spark, "index-sizes")
    configs = index_build.read_configs(read_table(spark, base, "index_configs"))
    index_build.build_index_matrix(read_products(spark, base), configs, root)
    return index_build.index_sizes(spark, configs, root)


def build_ann_index_job(spark: SparkSession, base: str) -> DataFrame:
    idx = ann.build_ann_index(product_side(written(load_index(spark, base, ["embedding"]))))
    return idx.cells.select("product_id", "cell")


# ---------------------------------------------------------------- retrieval


def text_search_job(spark: SparkSession, base: str) -> DataFrame:
    """BM25 top 10 per prepared query over the products' search text."""
    index = build_text_index(load_index(spark, base, ["search_text", *FILTER_COLUMNS]))
    return text_search(index, load_queries(spark, base), k=10)


def text_search_product_name_job(spark: SparkSession, base: str) -> DataFrame:
    index = build_text_index(load_index(spark, base, ["product_name", *FILTER_COLUMNS]), text_col="product_name")
    return text_search(index, load_queries(spark, base), k=10)


def text_search_filtered_job(spark: SparkSession, base: str) -> DataFrame:
    index = build_text_index(load_index(spark, base, ["search_text", *FILTER_COLUMNS]))
    return text_search(index, load_queries_with_class(spark, base), k=10, per_query_filter=True)


def vector_search_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact cosine top 10 per prepared query over the stand-in vectors."""
    products = product_side(written(load_index(spark, base, ["embedding"])))
    return vector_search(query_vectors(load_queries(spark, base)), products, k=10)


def filtered_vector_search_job(spark: SparkSession, base: str) -> DataFrame:
    products = product_side(written(load_index(spark, base, ["embedding", *FILTER_COLUMNS]).where(study.quality())))
    return vector_search(query_vectors(load_queries(spark, base)), products, k=10)


def ann_search_job(spark: SparkSession, base: str) -> DataFrame:
    idx = ann.build_ann_index(product_side(written(load_index(spark, base, ["embedding"]))))
    return ann.ann_search(query_vectors(load_queries(spark, base)), idx, k=10)


def ann_search_calibrated_job(spark: SparkSession, base: str, target: float = 0.95) -> DataFrame:
    """Approximate top 10 on two indexes, each probing the fewest cells that reach the ``target`` recall.

    One index holds the hashed vectors, one those of the sentence model. Each
    is written with its probe count and the recall it reached.
    """
    root = new_work_dir(spark, "calibrated")
    model = embed_catalog_model_job(spark, base)
    sides = {
        "hashed": (load_index(spark, base, ["embedding"]), query_vectors(load_queries(spark, base))),
        "model": (model.where("kind = 'product'").select(F.col("id").alias("product_id"), "embedding"),
                  model.where("kind = 'query' and embedding is not null").select(F.col("id").alias("query_id"), F.col("embedding").alias("qvec"))),
    }
    found = []
    for name, (products, queries) in sides.items():
        queries = cut_lineage(queries)
        index = ann.build_ann_index(product_side(written(products)))
        n_probe, recall = ann.calibrate_probes(queries, index, target)
        storage.commit_table(index.cells, f"{root}/{name}", info={
            "n_probe": n_probe, "recall": recall, "n_cells": index.n_cells, "centroids": index.centroids.tolist()})
        found.append(ann.ann_search(queries, index, k=10, n_probe=n_probe).select(
            F.lit(name).alias("index_name"), *HIT_COLUMNS, F.lit(n_probe).alias("n_probe")))
    return found[0].unionByName(found[1]).select("index_name", "query_id", "rank", "product_id", "score", "n_probe")


def ann_recall_sweep_job(spark: SparkSession, base: str) -> DataFrame:
    """Recall at 10 of approximate search against exact search, per probe count."""
    products = product_side(written(load_index(spark, base, ["embedding"])))
    qv = cut_lineage(query_vectors(load_queries(spark, base)))
    exact = cut_lineage(vector_search(qv, products, k=10))
    idx = ann.build_ann_index(products)
    probes = sorted({1, 2, max(1, idx.n_cells // 8), ann.default_probes(idx.n_cells), max(1, idx.n_cells // 2),
                     idx.n_cells})
    rows = []
    for p in probes:
        approx = ann.ann_search(qv, idx, k=10, n_probe=p)
        rec = ann.recall_against(exact, approx).agg(F.avg("recall").alias("recall"),
                                                    F.count(F.lit(1)).alias("queries")).first()
        rows.append((p, idx.n_cells, float(rec["recall"] or 0.0), int(rec["queries"])))
    return spark.createDataFrame(rows, "n_probe int, n_cells int, mean_recall double, queries bigint")


def compressed_search_job(spark: SparkSession, base: str) -> DataFrame:
    idx = ann.build_compressed_index(product_side(written(load_index(spark, base, ["embedding"]))))
    return ann.compressed_search(query_vectors(load_queries(spark, base)), idx, k=10)


def _legs(spark: SparkSession, base: str, window: int, filtered: bool = False, index: DataFrame | None = None):
    if index is None:
        index = written(load_index(spark, base, SEARCH_COLUMNS))
    ti = build_text_index(index)
    queries = load_queries(spark, base)
    prods = product_side(index, with_filters=True)
    pfilter = None
    if filtered:
        pfilter = study.quality()
        prods = prods.where(study.quality())
    t = text_search(ti, queries, k=window, product_filter=pfilter)
    v = vector_search(query_vectors(queries), prods.select("product_id", "pvec"), k=window)
    return t, v


def hybrid_rrf_job(spark: SparkSession, base: str) -> DataFrame:
    t, v = _legs(spark, base, fusion.RRF_WINDOW)
    return fusion.hybrid_rrf(t, v, k=10)


def hybrid_filtered_job(spark: SparkSession, base: str) -> DataFrame:
    t, v = _legs(spark, base, fusion.RRF_WINDOW, filtered=True)
    return fusion.hybrid_rrf(t, v, k=10)


def hybrid_linear_job(spark: SparkSession, base: str) -> DataFrame:
    t, v = _legs(spark, base, fusion.RRF_WINDOW)
    return fusion.hybrid_linear(t, v, k=10, alpha=fusion.DEFAULT_ALPHA)


def hybrid_linear_raw_text_job(spark: SparkSession, base: str) -> DataFrame:
    t, v = _legs(spark, base, fusion.RRF_WINDOW)
    return fusion.hybrid_linear(t, v, k=10, alpha=fusion.DEFAULT_ALPHA, scale_text=False)


def rerank_job(spark: SparkSession, base: str) -> DataFrame:
    """Top 50 fused hits per query rescored pairwise; best 10 kept."""
    from shelfrank.operators.rerank import lexical_pair_scorer, rerank

    index = written(load_index(spark, base, ["product_name", *SEARCH_COLUMNS]))
    queries = load_queries(spark, base)
    t, v = _legs(spark, base, 50, index=index)
    fused = fusion.hybrid_rrf(t, v, k=50, window=50)
    return rerank(fused, queries, index, lexical_pair_scorer, keep=10)


def learned_ranking_job(spark: SparkSession, base: str) -> DataFrame:
    """The first 50 fused hits of each query, ordered by a model that learned from the judgments of other queries.

    Written next to them: mean nDCG before and after, and a model of all
    judgments to rank new queries with.
    """
    root = new_work_dir(spark, "learned-ranking")
    index = written(load_index(spark, base, ["product_name", *SEARCH_COLUMNS]))
    queries, qrels = cut_lineage(load_queries(spark, base)), cut_lineage(load_qrels(spark, base))
    text_index = build_text_index(index)
    text = text_search(text_index, queries, k=50)
    fused = fusion.hybrid_rrf(text, vector_search(query_vectors(queries), product_side(index), k=50), k=50, window=50)
    hits = learned_ranking.describe_pairs(fused.select("query_id", "product_id", F.col("rank").alias("first_rank")), queries, index, text_index)
    judged = cut_lineage(learned_ranking.describe_pairs(qrels.select("query_id", "product_id", "grade"), queries, index, text_index))
    storage.commit_table(learned_ranking.rank_unseen(hits, judged, queries), f"{root}/hits")
    ranked = storage.read_committed(spark, f"{root}/hits")
    runs = [metrics.hits_as_run(ranked.withColumn("rank", F.col(rank)), run) for run, rank in (("before", "first_rank"), ("after", "rank"))]
    scores = metrics.per_query_metrics(runs[0].unionByName(runs[1]), qrels, cat.judged_queries(queries, qrels), ids=["before", "after"])
    storage.commit_table(metrics.mean_metrics(scores), f"{root}/quality")
    model = learned_ranking.learn(judged)
    if model is not None:
        model.write().save(f"{root}/model")
    return ranked


# ---------------------------------------------------------------- requests and display


def normalize_requests_job(spark: SparkSession, base: str) -> DataFrame:
    return normalize_requests(read_table(spark, base, "search_requests"))


def clean_query_job(spark: SparkSession, base: str) -> DataFrame:
    req = read_table(spark, base, "search_requests")
    return req.select("request_id", clean_query(F.coalesce("query", F.lit(""))).alias("cleaned"))


def catalog_filter_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return search_plan.catalog_filter_counts(read_table(spark, base, "search_requests"),
                                             load_index(spark, base, FILTER_COLUMNS))


def search_job(spark: SparkSession, base: str) -> DataFrame:
    index = written(load_index(spark, base))
    ti = build_text_index(index)
    return search_plan.search(read_table(spark, base, "search_requests"), index, ti)


def search_stored_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the index, then answer the requests from it with linear fusion."""
    folder = new_work_dir(spark, "stored-index")
    stored_index.store_index(spark, folder, lambda: load_index(spark, base, SEARCH_COLUMNS))
    hits = stored_index.search_stored(spark, folder, read_table(spark, base, "search_requests"), search_plan.SearchConfig(fusion="linear"))
    return hits.select("request_id", "rank", "product_id", "score", "label", "k", "filtered")


def search_updated_index_job(spark: SparkSession, base: str, batches: int = 3) -> DataFrame:
    """Store the index, apply the change feed to it in batches, and answer the requests from what it then holds.

    The answers after the first batch are written next to the index.
    """
    folder = new_work_dir(spark, "updatable-index")
    requests, events = read_table(spark, base, "search_requests"), read_table(spark, base, "product_feed")
    updatable_index.create_index(spark, folder, lambda: load_index(spark, base, SEARCH_COLUMNS))
    last = events.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    width = ((last["high"] or 0) - (last["low"] or 0)) // batches + 1
    for k in range(batches):
        first = (last["low"] or 0) + k * width
        updatable_index.apply_changes(spark, folder, events.where(F.col("seq").between(first, first + width - 1)))
        if k == 0:
            storage.commit_table(updatable_index.search_current(spark, folder, requests), f"{folder}/answers")
    return updatable_index.search_current(spark, folder, requests).select("request_id", "rank", "product_id", "score", "seq")


def search_results_page_job(spark: SparkSession, base: str) -> DataFrame:
    index = written(load_index(spark, base))
    ti = build_text_index(index)
    hits = search_plan.search(read_table(spark, base, "search_requests"), index, ti)
    hyd = display.hydrate_hits(hits.where(F.col("error").isNull()), index)
    keep = ["request_id", "rank", "product_id", "score", "label", "error"]
    shown = display.format_hits(hyd, keep)
    errs = hits.where(F.col("error").isNotNull()).select(
        *keep, *[F.lit(None).cast("string").alias(c) for c in ("name", "class", "description", "features", "rating")])
    cols = ["request_id", "rank", "product_id", "score", "label", "name", "class", "description", "features",
            "rating", "error"]
    return shown.select(*cols).unionByName(errs.select(*cols))


def hydrate_hits_job(spark: SparkSession, base: str) -> DataFrame:
    hits = load_runs(spark, base).distinct()
    out = display.hydrate_hits(hits, load_index(spark, base, display.DISPLAY_FIELDS))
    return out.select("run_id", "query_id", "rank", "product_id", "score", *display.DISPLAY_FIELDS)


def format_hits_job(spark: SparkSession, base: str) -> DataFrame:
    hits = load_runs(spark, base).distinct()
    hyd = display.hydrate_hits(hits, load_index(spark, base, display.DISPLAY_FIELDS))
    return display.format_hits(hyd, ["run_id", "query_id", "rank", "product_id"])


def fetch_products_job(spark: SparkSession, base: str) -> DataFrame:
    shown = [*display.DISPLAY_FIELDS, "rating_count", "review_count"]
    return display.fetch_products(load_index(spark, base, shown), load_runs(spark, base)).select("product_id", *shown)


def facets_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.facets(load_index(spark, base, ["product_class", "average_rating"]))


# ---------------------------------------------------------------- evaluation


def ndcg_at_k_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ranking_metrics(load_runs(spark, base), load_qrels(spark, base)).select("run_id", "query_id", "ndcg")


def recall_at_k_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ranking_metrics(load_runs(spark, base), load_qrels(spark, base)).select("run_id", "query_id", "recall")


def precision_at_k_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.ranking_metrics(load_runs(spark, base), load_qrels(spark, base)).select(
        "run_id", "query_id", "precision")


def judged_at_k_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of each submitted ranking's top 10 that carries a judgment."""
    return metrics.judged_at_k(load_runs(spark, base), load_qrels(spark, base))


def judgment_pool_job(spark: SparkSession, base: str) -> DataFrame:
    """Hits that still need a human judgment."""
    return metrics.judgment_pool(load_runs(spark, base), load_qrels(spark, base), load_queries(spark, base),
                                 load_index(spark, base, ["product_name"]))


def per_query_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return metrics.per_query_metrics(load_runs(spark, base), load_qrels(spark, base), load_queries(spark, base))


def evaluate_runs_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean metrics per run; the per-query table is written next to the means."""
    root = new_work_dir(spark, "evaluation")
    pq = metrics.per_query_metrics(load_runs(spark, base), load_qrels(spark, base), load_queries(spark, base))
    storage.commit_table(pq, f"{root}/per_query")
    means = metrics.mean_metrics(storage.read_committed(spark, f"{root}/per_query"))
    storage.commit_table(means, f"{root}/means")
    return storage.read_committed(spark, f"{root}/means").select(
        "run_id", F.col("queries").cast("bigint"), "mean_ndcg", "mean_recall", "mean_precision")


def compare_runs_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "compare")
    pq = metrics.per_query_metrics(load_runs(spark, base), load_qrels(spark, base), load_queries(spark, base),
                                   ids=["bm25", "hybrid_rrf"])
    summary, diffs = metrics.compare_runs(pq, "bm25", "hybrid_rrf", 0.02)
    storage.commit_table(diffs, f"{root}/per_query_differences")
    return summary


def run_significance_job(spark: SparkSession, base: str) -> DataFrame:
    """For every two submitted runs, whether their difference in ranking quality could be chance."""
    return significance.run_significance(metrics.per_query_metrics(load_runs(spark, base), load_qrels(spark, base), load_queries(spark, base)))


def _judged_searches(spark: SparkSession, base: str) -> tuple[TextIndex, DataFrame, DataFrame, DataFrame]:
    """The text index, the products to search by vector, the qrels and the judged queries."""
    index = written(load_index(spark, base, SEARCH_COLUMNS))
    qrels = cut_lineage(load_qrels(spark, base))
    judged = cut_lineage(cat.judged_queries(load_queries(spark, base), qrels))
    return build_text_index(index), product_side(index, with_filters=True), qrels, judged


def study_methods(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    text_index, products, qrels, judged = _judged_searches(spark, base)
    legs = study.Legs(*study.text_legs(text_index, judged), *study.vector_legs(cut_lineage(query_vectors(judged)), products))
    table = study.evaluate_methods(study.method_runs(legs), qrels, judged)
    if out:
        files.write_study(table, out)
        return spark.read.schema("search_method string, ndcg double, recall double, precision double") \
            .option("header", "true").csv(out)
    return table


def study_methods_job(spark: SparkSession, base: str) -> DataFrame:
    return study_methods(spark, base, f"{new_work_dir(spark, 'study')}/study.csv")


def alpha_sweep_job(spark: SparkSession, base: str) -> DataFrame:
    text_index, products, qrels, judged = _judged_searches(spark, base)
    text = text_search(text_index, judged, k=study.STUDY_K)
    near = vector_search(query_vectors(judged), products.select("product_id", "pvec"), k=study.STUDY_K)
    return study.alpha_sweep(text, near, qrels, judged)


def leaderboard_job(spark: SparkSession, base: str) -> DataFrame:
    return study.leaderboard(study_methods(spark, base))


def run_study(spark: SparkSession, base: str) -> DataFrame:
    """Every configured index by every method, with time per query and stored size.

    The indexes are built and written first, one vector table per model.
    Then each search runs by itself and is timed: the text legs once for all
    indexes, the vector legs and each fusion once per index. The runs of all
    indexes are tagged with the index name and evaluated in one grouped pass.
    Times are wall-clock milliseconds per judged query, without building.
    """
    root = new_work_dir(spark, "study-indexes")
    configs = index_build.read_configs(read_table(spark, base, "index_configs"))
    index_build.build_index_matrix(read_products(spark, base), configs, root)
    catalog = storage.read_committed(spark, f"{root}/catalog")
    ti = build_text_index(catalog)
    qrels = cut_lineage(load_qrels(spark, base))
    judged = cut_lineage(cat.judged_queries(load_queries(spark, base), qrels))
    n_q = max(1, judged.count())
    allowed = cut_lineage(catalog.where(study.quality()).select("product_id"))
    text = study.timed(text_search(ti, judged, k=study.STUDY_K))
    text_filtered = study.timed(text_search(ti, judged, k=study.STUDY_K, product_filter=study.quality()))
    asked: dict[str, DataFrame] = {}
    tagged, timing = [], []
    for c in configs:
        if c.model not in asked:
            asked[c.model] = cut_lineage(query_vectors(judged, dims=c.dims))
        opened = index_build.open_index(spark, root, c)
        if not tagged:
            study.timed(study.vector_leg(asked[c.model], opened))  # starts the Python workers, which no method should pay for
        vector = study.timed(study.vector_leg(asked[c.model], opened))
        vector_filtered = study.timed(study.vector_leg(asked[c.model], opened, allowed))
        for method, (hits, seconds) in study.timed_methods(text, text_filtered, vector, vector_filtered).items():
            tagged.append(metrics.hits_as_run(hits, f"{c.index_name}{RUN_TAG}{method}"))
            timing.append((c.index_name, method, 1000.0 * seconds / n_q))
    all_runs = tagged[0]
    for r in tagged[1:]:
        all_runs = all_runs.unionByName(r)
    ids = [f"{c.index_name}{RUN_TAG}{m}" for c in configs for m in study.METHODS]
    scores = study.evaluate_methods(cut_lineage(all_runs), qrels, judged, methods=ids)
    parts = F.split(F.col("search_method"), RUN_TAG)
    scores = scores.select(parts[0].alias("index_name"), parts[1].alias("search_method"), "ndcg", "recall", "precision")
    times = spark.createDataFrame(timing, "index_name string, search_method string, avg_query_time double")
    sizes = index_build.index_sizes(spark, configs, root).select("index_name", "model", "algorithm", "total_memory_mb")
    return scores.join(broadcast_if_small(times), ["index_name", "search_method"]).join(broadcast_if_small(sizes), "index_name").select(
        "index_name", "model", "algorithm", "search_method", "ndcg", "recall", "precision", "avg_query_time",
        "total_memory_mb")


def run_study_job(spark: SparkSession, base: str) -> DataFrame:
    return run_study(spark, base)


def study_latency_job(spark: SparkSession, base: str) -> DataFrame:
    """Milliseconds per judged query of each method on each configured index."""
    return run_study(spark, base).select("index_name", "search_method", "avg_query_time")


# ---------------------------------------------------------------- logs and feed


def latency_report_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.latency_report(read_table(spark, base, "query_log"))


def zero_hit_queries_job(spark: SparkSession, base: str) -> DataFrame:
    """Served queries that returned no hits, by how often."""
    return reports.zero_hit_queries(read_table(spark, base, "query_log"))


def stream_latency_report_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "latency-stream")
    return latency_stream.stream_latency_report(spark, table_path(base, "query_log"), f"{root}/report",
                                                f"{root}/checkpoint")


def late_feed_events_job(spark: SparkSession, base: str) -> DataFrame:
    return feed_ops.late_events(read_table(spark, base, "product_feed"))


def merge_catalog_updates(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Merge the change feed into the index at ``path``, built now where there is none, and return what it holds."""
    index_build.ensure_index(read_products(spark, base), path)
    table = f"{path.rstrip('/')}/index"
    feed_ops.merge_in_place(spark, table, read_table(spark, base, "product_feed"))
    index = index_build.live_rows(storage.read_committed(spark, table))
    return (index if "seq" in index.columns else index.withColumn("seq", F.lit(None).cast("bigint"))).select(*feed_ops.MERGED_COLUMNS)


def merge_catalog_updates_job(spark: SparkSession, base: str) -> DataFrame:
    """The built index with the change feed merged in as its new version."""
    return merge_catalog_updates(spark, base, new_work_dir(spark, "merge"))


def replay_query_log_job(spark: SparkSession, base: str) -> DataFrame:
    """How much of each served query's first page stays if hybrid search replaces vector search.

    The mean over all requests is written next to the pages.
    """
    root = new_work_dir(spark, "replay")
    index = written(load_index(spark, base, SEARCH_COLUMNS))
    pages = replay.replay(replay.served_queries(read_table(spark, base, "query_log")), build_text_index(index), product_side(index))
    storage.commit_table(pages, f"{root}/pages")
    pages = storage.read_committed(spark, f"{root}/pages")
    storage.commit_table(replay.mean_kept(pages), f"{root}/mean")
    return pages


def monitor_search_job(spark: SparkSession, base: str) -> DataFrame:
    """Index size, indexing failures, requests, errors and latencies of each day."""
    return monitoring.daily_series(load_index(spark, base, ["search_text"]), read_table(spark, base, "product_feed"),
                                   read_table(spark, base, "query_log"))


def evaluate_after_updates_job(spark: SparkSession, base: str) -> DataFrame:
    """Ranking quality of each query before and after the change feed; the means are written next to it."""
    root = new_work_dir(spark, "drift")
    queries, vectors = load_queries(spark, base), cut_lineage(query_vectors(load_queries(spark, base)))

    def hits(index: DataFrame) -> DataFrame:
        text = text_search(build_text_index(index), queries, k=fusion.RRF_WINDOW)
        return cut_lineage(fusion.hybrid_rrf(text, vector_search(vectors, product_side(index), k=fusion.RRF_WINDOW), k=10))

    before = written(load_index(spark, base))
    after = written(feed_ops.merge_updates(before, read_table(spark, base, "product_feed")))
    drift = monitoring.drift_after_updates(queries, load_qrels(spark, base), hits(before), hits(after), after)
    storage.commit_table(drift, f"{root}/per_query")
    drift = storage.read_committed(spark, f"{root}/per_query")
    storage.commit_table(monitoring.drift_summary(drift), f"{root}/means")
    return drift


def stream_index_job(spark: SparkSession, base: str) -> DataFrame:
    root = new_work_dir(spark, "stream-index")
    return feed_ops.stream_index(spark, table_path(base, "product_feed"), f"{root}/index", f"{root}/checkpoint")
