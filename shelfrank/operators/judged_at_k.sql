-- Share of each ranking's first 10 positions that carry a judgment.
WITH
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
runs AS (
  SELECT DISTINCT run_id, query_id, product_id, rank, score FROM search_runs
),
positions AS (
  SELECT run_id, query_id, product_id,
    row_number() OVER (PARTITION BY run_id, query_id ORDER BY rank, product_id) AS pos
  FROM runs
)
SELECT p.run_id, p.query_id, count(j.product_id) / 10.0 AS judged, count(*)::INT AS hits
FROM positions p LEFT JOIN qrels j USING (query_id, product_id)
WHERE p.pos <= 10 GROUP BY p.run_id, p.query_id
