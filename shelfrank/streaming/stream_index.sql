-- The index built from the whole feed: each product's winning upsert.
WITH
winners AS (
  SELECT * REPLACE (regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id) FROM product_feed
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') ORDER BY event_ts DESC, seq DESC) = 1
),
upserts AS (
  SELECT seq, regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id,
    regexp_replace(coalesce(product_name, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_name, regexp_replace(coalesce(product_class, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_class,
    coalesce(TRY_CAST(regexp_replace(average_rating, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE), 0.0) AS average_rating, coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(rating_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) AS rating_count, coalesce(TRY_CAST(trunc(TRY_CAST(regexp_replace(review_count, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) AS BIGINT), 0) AS review_count,
    concat_ws('. ',
      nullif(regexp_replace(coalesce(product_name, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(coalesce(product_class, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(translate(regexp_replace(coalesce(category_hierarchy, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '/', ' '), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(coalesce(product_description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), ''),
      nullif(regexp_replace(translate(regexp_replace(coalesce(product_features, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '|:', '  '), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '')) AS search_text
  FROM winners WHERE op = 'upsert'
),
p_tok AS (
  SELECT product_id, unnest(list_transform(regexp_extract_all(coalesce(search_text, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t))) AS tok FROM upserts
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
dense AS (
  SELECT i.product_id, list(coalesce(v.v, 0.0::FLOAT) ORDER BY r.b) AS embedding
  FROM (SELECT DISTINCT product_id FROM p_vec) i CROSS JOIN (SELECT range::INT AS b FROM range(64)) r
  LEFT JOIN p_vec v ON v.product_id = i.product_id AND v.b = r.b
  GROUP BY i.product_id
)
SELECT u.product_id, product_name, product_class, average_rating, rating_count, review_count, search_text,
  d.embedding, seq
FROM upserts u LEFT JOIN dense d USING (product_id)
