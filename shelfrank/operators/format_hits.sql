-- Hydrated hits formatted for display.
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
hits AS (
  SELECT DISTINCT run_id, query_id, product_id, rank, score FROM search_runs
),
hydrated AS (
  SELECT h.run_id, h.query_id, h.rank, h.product_id, h.score, i.product_name, i.product_class,
    i.product_description, i.product_features, i.average_rating
  FROM hits h LEFT JOIN idx i USING (product_id)
),
fmt_src AS (
  SELECT row_number() OVER () AS rid, h.*, coalesce(h.product_description, '') AS d,
    CASE WHEN coalesce(h.product_features, '') = '' THEN ''
         ELSE array_to_string(string_split(h.product_features, '|')[1:3], ', ') END AS f
  FROM hydrated h
),
description_chars AS (
  SELECT rid, ch, sum(CASE WHEN unicode(ch) > 65535 THEN 2 ELSE 1 END) OVER (PARTITION BY rid ORDER BY i) AS units, i
  FROM (SELECT rid, unnest(regexp_extract_all(left(d, 220), '(?s).')) AS ch,
          unnest(range(1, length(left(d, 220)) + 1)) AS i
        FROM fmt_src WHERE (length(d) + length(regexp_replace(d, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 220)
),
description_cut AS (
  SELECT rid, string_agg(ch, '' ORDER BY i) || '…' AS description FROM description_chars WHERE units <= 220 GROUP BY rid
),
features_chars AS (
  SELECT rid, ch, sum(CASE WHEN unicode(ch) > 65535 THEN 2 ELSE 1 END) OVER (PARTITION BY rid ORDER BY i) AS units, i
  FROM (SELECT rid, unnest(regexp_extract_all(left(f, 120), '(?s).')) AS ch,
          unnest(range(1, length(left(f, 120)) + 1)) AS i
        FROM fmt_src WHERE (length(f) + length(regexp_replace(f, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 120)
),
features_cut AS (
  SELECT rid, string_agg(ch, '' ORDER BY i) || '…' AS features FROM features_chars WHERE units <= 120 GROUP BY rid
),
formatted AS (
  SELECT s.*, coalesce(s.product_name, '') AS name, coalesce(s.product_class, '') AS class,
    coalesce(dc.description, s.d) AS description, coalesce(fc.features, s.f) AS features,
    CASE WHEN s.average_rating IS NULL OR s.average_rating = 0 OR isnan(s.average_rating) THEN '—'
         ELSE round(s.average_rating::DECIMAL(38, 25), 1)::DECIMAL(38, 1)::VARCHAR END AS rating
  FROM fmt_src s LEFT JOIN description_cut dc USING (rid) LEFT JOIN features_cut fc USING (rid)
)
SELECT run_id, query_id, rank, product_id, name, class, description, features, rating FROM formatted
