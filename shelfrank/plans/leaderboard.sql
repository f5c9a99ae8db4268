-- Study methods ranked by nDCG, then recall, then name.
WITH
raw_products AS (
  SELECT row_number() OVER () AS src_row, * FROM products
),
catalog AS (
  SELECT src_row,
    regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id,
    regexp_replace(product_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_name,
    regexp_replace(product_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_class,
    regexp_replace(category_hierarchy, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS category_hierarchy,
    regexp_replace(product_description, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_description,
    regexp_replace(product_features, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_features,
    coalesce(TRY_CAST(regexp_replace(average_rating, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0.0) AS average_rating,
    coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(rating_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) AS rating_count,
    coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(review_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) AS review_count,
    concat_ws('. ',
      nullif(regexp_replace(product_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(product_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(translate(regexp_replace(category_hierarchy, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '/', ' '), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(product_description, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(translate(regexp_replace(product_features, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '|:', '  '), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS search_text
  FROM raw_products
  WHERE regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
),
idx AS (
  SELECT * EXCLUDE (src_row) FROM catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_row DESC) = 1
),
judged AS (
  SELECT id::BIGINT AS id, regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query_id, regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id,
    CASE lower(regexp_replace(label, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) WHEN 'exact' THEN 2 WHEN 'partial' THEN 1 WHEN 'irrelevant' THEN 0 END::INT AS grade
  FROM judgments
),
prepared_judgments AS (
  SELECT * FROM judged WHERE grade IS NOT NULL AND query_id <> '' AND product_id <> ''
),
qrels AS (
  SELECT query_id, product_id, arg_max(grade, id) AS grade, max(id) AS id
  FROM prepared_judgments GROUP BY query_id, product_id
),
prepared_queries AS (
  SELECT regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query_id, regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query FROM search_queries
  WHERE regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
),
queries AS (
  SELECT * FROM prepared_queries WHERE query_id IN (SELECT query_id FROM qrels)
),
bm_docs AS (
  SELECT product_id, list_transform(regexp_extract_all(coalesce(search_text, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS toks FROM idx
),
bm_stats AS (
  SELECT count(*)::DOUBLE AS n, avg(len(toks)) AS avgdl FROM bm_docs
),
bm_post AS (
  SELECT term, product_id, count(*)::INT AS tf, any_value(doc_len)::INT AS doc_len
  FROM (SELECT product_id, len(toks) AS doc_len, unnest(toks) AS term FROM bm_docs)
  GROUP BY term, product_id
),
bm_df AS (
  SELECT term, count(*)::BIGINT AS df FROM bm_post GROUP BY term
),
bm_qterms AS (
  SELECT DISTINCT query_id, unnest(list_transform(regexp_extract_all(coalesce(query, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS term FROM queries
),
bm_scores AS (
  SELECT q.query_id, p.product_id,
    sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
        / (p.tf + 1.2 * (1 - 0.75 + 0.75 * p.doc_len / s.avgdl))) AS score
  FROM bm_qterms q JOIN bm_post p USING (term) JOIN bm_df d USING (term) CROSS JOIN bm_stats s
  GROUP BY ALL
),
p_tok AS (
  SELECT product_id, unnest(list_transform(regexp_extract_all(coalesce(search_text, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS tok FROM idx
),
p_cnt AS (
  SELECT product_id, (('0x' || substr(md5(tok), 1, 8))::UBIGINT % 64)::INT AS b, count(*)::DOUBLE AS c
  FROM p_tok GROUP BY ALL
),
p_vec AS (
  SELECT product_id, b, (c / sqrt(sum(c * c) OVER (PARTITION BY product_id)))::FLOAT AS v FROM p_cnt
),
p_norm AS (
  SELECT product_id, sqrt(sum(v::DOUBLE * v::DOUBLE)) AS n FROM p_vec GROUP BY ALL
),
q_tok AS (
  SELECT query_id, unnest(list_transform(regexp_extract_all(coalesce(query, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS tok FROM queries
),
q_cnt AS (
  SELECT query_id, (('0x' || substr(md5(tok), 1, 8))::UBIGINT % 64)::INT AS b, count(*)::DOUBLE AS c
  FROM q_tok GROUP BY ALL
),
q_vec AS (
  SELECT query_id, b, (c / sqrt(sum(c * c) OVER (PARTITION BY query_id)))::FLOAT AS v FROM q_cnt
),
q_norm AS (
  SELECT query_id, sqrt(sum(v::DOUBLE * v::DOUBLE)) AS n FROM q_vec GROUP BY ALL
),
dots AS (
  SELECT qv.query_id, pv.product_id, sum(qv.v::DOUBLE * pv.v::DOUBLE) AS d
  FROM q_vec qv JOIN p_vec pv USING (b) GROUP BY ALL
),
distances AS (
  SELECT qn.query_id, pn.product_id, 1.0 - coalesce(dots.d, 0.0) / (qn.n * pn.n) AS score
  FROM q_norm qn CROSS JOIN p_norm pn
  LEFT JOIN dots ON dots.query_id = qn.query_id AND dots.product_id = pn.product_id
),
text_leg AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank,
    product_id, score FROM bm_scores QUALIFY rank <= 25
),
text_leg_f AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank,
    product_id, score FROM (SELECT s.* FROM bm_scores s JOIN idx USING (product_id) WHERE average_rating >= 4 AND review_count >= 1) QUALIFY rank <= 25
),
vector_leg AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9), product_id) AS rank,
    product_id, score FROM distances QUALIFY rank <= 25
),
vector_leg_f AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9), product_id) AS rank,
    product_id, score FROM (SELECT d.* FROM distances d JOIN idx USING (product_id) WHERE average_rating >= 4 AND review_count >= 1) QUALIFY rank <= 25
),
linear_parts AS (
  SELECT query_id, product_id, score / max(score) OVER (PARTITION BY query_id) AS tp, 0.0 AS vp FROM text_leg
  UNION ALL
  SELECT query_id, product_id, 0.0, 1.0 - score / 2.0 FROM vector_leg
),
linear_sums AS (
  SELECT query_id, product_id, sum(tp) AS t, sum(vp) AS v FROM linear_parts GROUP BY ALL
),
alphas AS (
  SELECT * FROM (VALUES (0.20, 'hybrid_linear_text_020'), (0.35, 'hybrid_linear_text_035'),
    (0.50, 'hybrid_linear_text_050'), (0.65, 'hybrid_linear_text_065'), (0.80, 'hybrid_linear_text_080')) a(alpha, method)
),
linear_hits AS (
  SELECT method, alpha, query_id, product_id,
    row_number() OVER (PARTITION BY alpha, query_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM (SELECT a.method, a.alpha, s.query_id, s.product_id, a.alpha * s.t + (1 - a.alpha) * s.v AS score
        FROM linear_sums s CROSS JOIN alphas a)
  QUALIFY rank <= 25
),
method_hits AS (
  SELECT 'bm25' AS method, query_id, product_id, rank FROM text_leg
  UNION ALL SELECT 'vector', query_id, product_id, rank FROM vector_leg
  UNION ALL SELECT 'vector_filtered', query_id, product_id, rank FROM vector_leg_f
  UNION ALL (SELECT 'hybrid_rrf' AS method, query_id, product_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM (SELECT query_id, product_id, sum(1.0 / (60 + rank)) AS score
        FROM (SELECT query_id, product_id, rank FROM text_leg UNION ALL SELECT query_id, product_id, rank FROM vector_leg)
        GROUP BY ALL)
  QUALIFY rank <= 25)
  UNION ALL (SELECT 'hybrid_rrf_filtered' AS method, query_id, product_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank
  FROM (SELECT query_id, product_id, sum(1.0 / (60 + rank)) AS score
        FROM (SELECT query_id, product_id, rank FROM text_leg_f UNION ALL SELECT query_id, product_id, rank FROM vector_leg_f)
        GROUP BY ALL)
  QUALIFY rank <= 25)
  UNION ALL SELECT method, query_id, product_id, rank FROM linear_hits
),
ideal AS (
  SELECT query_id, sum(grade / log2(r + 1)) AS ideal
  FROM (SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS r FROM qrels)
  WHERE r <= 10 GROUP BY query_id
),
relevant AS (
  SELECT query_id, count(*) FILTER (WHERE grade > 0) AS relevant FROM qrels GROUP BY query_id
),
graded AS (
  SELECT h.method, h.query_id, h.rank AS pos, coalesce(j.grade, 0) AS grade
  FROM method_hits h LEFT JOIN qrels j USING (query_id, product_id)
),
scored AS (
  SELECT g.method, g.query_id,
    CASE WHEN coalesce(any_value(i.ideal), 0) > 0
      THEN sum(CASE WHEN g.pos <= 10 THEN g.grade / log2(g.pos + 1) ELSE 0 END) / any_value(i.ideal) ELSE 0.0 END AS ndcg,
    CASE WHEN coalesce(any_value(r.relevant), 0) > 0
      THEN (count(*) FILTER (WHERE g.pos <= 25 AND g.grade > 0)) / least(any_value(r.relevant), 25) ELSE 0.0 END AS recall,
    (count(*) FILTER (WHERE g.pos <= 25 AND g.grade > 0)) / 25.0 AS precision
  FROM graded g LEFT JOIN ideal i USING (query_id) LEFT JOIN relevant r USING (query_id)
  GROUP BY g.method, g.query_id
),
keys AS (SELECT DISTINCT method FROM method_hits),
means AS (
  SELECT k.method, avg(coalesce(s.ndcg, 0.0)) AS ndcg, avg(coalesce(s.recall, 0.0)) AS recall,
    avg(coalesce(s.precision, 0.0)) AS precision
  FROM keys k CROSS JOIN queries q LEFT JOIN scored s ON s.method = k.method AND s.query_id = q.query_id
  GROUP BY k.method
)
SELECT row_number() OVER (ORDER BY ndcg DESC, recall DESC, method)::INT AS position, method AS search_method,
  ndcg, recall, precision, row_number() OVER (ORDER BY ndcg DESC, recall DESC, method) = 1 AS winner
FROM means
