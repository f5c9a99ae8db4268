-- Prepared judgments whose product and query both exist.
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
queries AS (
  SELECT regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query_id, regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query FROM search_queries
  WHERE regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
),
judged AS (
  SELECT id::BIGINT AS id, regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query_id, regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id,
    CASE lower(regexp_replace(label, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) WHEN 'exact' THEN 2 WHEN 'partial' THEN 1 WHEN 'irrelevant' THEN 0 END::INT AS grade
  FROM judgments
),
prepared_judgments AS (
  SELECT * FROM judged WHERE grade IS NOT NULL AND query_id <> '' AND product_id <> ''
)
SELECT id, query_id, product_id, grade FROM prepared_judgments
WHERE product_id IN (SELECT product_id FROM catalog) AND query_id IN (SELECT query_id FROM queries)
