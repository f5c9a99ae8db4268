-- Each request answered with its own strategy, filters and k, or its error.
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
req AS (
  SELECT request_id::BIGINT AS request_id, regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS q, regexp_replace(strategy, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s, regexp_replace(class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cls,
    min_rating AS mr, min_reviews AS mv, k AS kk FROM search_requests
),
checked AS (
  SELECT *,
    CASE WHEN coalesce(q, '') = '' THEN 'missing required parameter "query"'
         WHEN mr <> '' AND NOT regexp_matches(mr, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$') THEN 'min_rating must be a number'
         WHEN mv <> '' AND (NOT regexp_matches(mv, '^[+-]?[0-9]+$') OR TRY_CAST(mv AS INT) IS NULL)
           THEN 'min_reviews must be an integer'
         WHEN kk <> '' AND (NOT regexp_matches(kk, '^[+-]?[0-9]+$') OR TRY_CAST(kk AS INT) IS NULL OR TRY_CAST(kk AS INT) <= 0)
           THEN 'k must be a positive integer'
         WHEN coalesce(nullif(s, ''), 'vector') NOT IN ('text', 'vector', 'hybrid')
           THEN 'unknown strategy "' || s || '" (want text, vector, or hybrid)' END AS error
  FROM req
),
normalized AS (
  SELECT request_id,
    CASE WHEN error IS NULL THEN q END AS query,
    CASE WHEN error IS NULL THEN coalesce(nullif(s, ''), 'vector') END AS strategy,
    CASE WHEN error IS NULL THEN cls END AS class,
    CASE WHEN error IS NULL THEN CASE WHEN mr = '' THEN 0.0 ELSE TRY_CAST(mr AS DOUBLE) END END AS min_rating,
    CASE WHEN error IS NULL THEN CASE WHEN mv = '' THEN 0 ELSE TRY_CAST(mv AS INT) END END AS min_reviews,
    CASE WHEN error IS NULL THEN CASE WHEN kk = '' THEN 10 ELSE TRY_CAST(kk AS INT) END END AS k,
    error
  FROM checked
),
queries AS (
  SELECT request_id AS query_id, query FROM normalized WHERE error IS NULL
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
text_ok AS (
  SELECT s.query_id, s.product_id, s.score FROM bm_scores s JOIN idx i USING (product_id)
  JOIN normalized r ON r.request_id = s.query_id WHERE (r.class = '' OR lower(regexp_replace(i.product_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = lower(r.class))
    AND (r.min_rating <= 0 OR i.average_rating >= r.min_rating)
    AND (r.min_reviews <= 0 OR i.review_count >= r.min_reviews)
),
vector_ok AS (
  SELECT d.query_id, d.product_id, d.score FROM distances d JOIN idx i USING (product_id)
  JOIN normalized r ON r.request_id = d.query_id WHERE (r.class = '' OR lower(regexp_replace(i.product_class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) = lower(r.class))
    AND (r.min_rating <= 0 OR i.average_rating >= r.min_rating)
    AND (r.min_reviews <= 0 OR i.review_count >= r.min_reviews)
),
text_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM text_ok
),
vector_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9), product_id) AS rank FROM vector_ok
),
fused AS (
  SELECT query_id, product_id, sum(1.0 / (60 + rank)) AS score
  FROM (SELECT query_id, product_id, rank FROM text_ranked WHERE rank <= 20
        UNION ALL SELECT query_id, product_id, rank FROM vector_ranked WHERE rank <= 20)
  GROUP BY ALL
),
fused_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, product_id) AS rank FROM fused
),
hits AS (
  SELECT r.request_id, h.rank::INT AS rank, h.product_id, h.score, r.strategy, r.k
  FROM normalized r JOIN text_ranked h ON h.query_id = r.request_id WHERE r.strategy = 'text' AND r.error IS NULL
  UNION ALL
  SELECT r.request_id, h.rank::INT, h.product_id, h.score, r.strategy, r.k
  FROM normalized r JOIN vector_ranked h ON h.query_id = r.request_id WHERE r.strategy = 'vector' AND r.error IS NULL
  UNION ALL
  SELECT r.request_id, h.rank::INT, h.product_id, h.score, r.strategy, r.k
  FROM normalized r JOIN fused_ranked h ON h.query_id = r.request_id WHERE r.strategy = 'hybrid' AND r.error IS NULL
),
answers AS (
  SELECT request_id, rank, product_id, score, strategy,
    CASE strategy WHEN 'hybrid' THEN 'hybrid/rrf' ELSE strategy END || ' · flat · all-minilm-l6-v2' AS label,
    NULL::VARCHAR AS error
  FROM hits WHERE rank <= k
  UNION ALL
  SELECT request_id, NULL::INT, NULL::VARCHAR, NULL::DOUBLE, NULL::VARCHAR, NULL::VARCHAR, error
  FROM normalized WHERE error IS NOT NULL
)
SELECT request_id, rank, product_id, score, strategy, label, error FROM answers
