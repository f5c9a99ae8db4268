-- Catalog id groups that need attention.
WITH
trimmed AS (
  SELECT regexp_replace(coalesce(product_id, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id, regexp_replace(coalesce(product_name, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_name,
    regexp_replace(coalesce(product_class, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_class, regexp_replace(coalesce(category_hierarchy, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS category_hierarchy,
    regexp_replace(coalesce(product_description, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_description, regexp_replace(coalesce(product_features, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_features,
    regexp_replace(coalesce(rating_count, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS rating_count, regexp_replace(coalesce(average_rating, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS average_rating,
    regexp_replace(coalesce(review_count, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS review_count
  FROM products
),
grouped AS (
  SELECT product_id, count(*) AS n_rows,
    count(DISTINCT (product_name, product_class, category_hierarchy, product_description, product_features,
                    rating_count, average_rating, review_count)) AS distinct_rows,
    count(*) FILTER (WHERE (rating_count <> '' AND NOT regexp_matches(rating_count, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
                        OR (average_rating <> '' AND NOT regexp_matches(average_rating, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
                        OR (review_count <> '' AND NOT regexp_matches(review_count, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) AS bad_numbers
  FROM trimmed GROUP BY product_id
),
verdicts AS (
  SELECT *, CASE WHEN product_id = '' THEN 'blank_id' WHEN distinct_rows > 1 THEN 'conflicting'
                 WHEN n_rows > 1 THEN 'repeated' ELSE 'ok' END AS verdict
  FROM grouped
)
SELECT product_id, n_rows, distinct_rows, bad_numbers, verdict FROM verdicts WHERE verdict <> 'ok' OR bad_numbers > 0
