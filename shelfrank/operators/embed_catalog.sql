-- H64 vector per indexed product; null without tokens.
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
dense AS (
  SELECT i.product_id, list(coalesce(v.v, 0.0::FLOAT) ORDER BY r.b) AS embedding
  FROM (SELECT DISTINCT product_id FROM p_vec) i CROSS JOIN (SELECT range::INT AS b FROM range(64)) r
  LEFT JOIN p_vec v ON v.product_id = i.product_id AND v.b = r.b
  GROUP BY i.product_id
)
SELECT idx.product_id, dense.embedding FROM idx LEFT JOIN dense USING (product_id)
