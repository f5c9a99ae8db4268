-- The 24 judged queries with the most exact judgments.
WITH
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
),
cands AS (
  SELECT q.query_id, q.query, count(*) FILTER (WHERE j.grade = 2) AS exact_count
  FROM queries q JOIN prepared_judgments j USING (query_id) GROUP BY q.query_id, q.query
)
SELECT row_number() OVER (ORDER BY exact_count DESC, query_id)::INT AS position, query_id, query, exact_count
FROM cands QUALIFY position <= 24
