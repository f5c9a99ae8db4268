-- Postings of search text: term frequency, document length, document frequency.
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
docs AS (
  SELECT product_id, list_transform(regexp_extract_all(coalesce(search_text, ''), '[\p{L}\p{N}_]+'), lambda t: lower(t)) AS toks FROM idx
),
post AS (
  SELECT term, product_id, count(*)::INT AS tf, any_value(doc_len)::INT AS doc_len
  FROM (SELECT product_id, len(toks) AS doc_len, unnest(toks) AS term FROM docs)
  GROUP BY term, product_id
)
SELECT term, product_id, tf, doc_len, count(*) OVER (PARTITION BY term) AS df FROM post
