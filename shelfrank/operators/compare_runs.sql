-- Mean nDCG drift from bm25 to hybrid_rrf, gaps under 0.02 counted as noise.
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
),
graded AS (
  SELECT p.*, coalesce(j.grade, 0) AS grade FROM positions p LEFT JOIN qrels j USING (query_id, product_id)
),
ideal AS (
  SELECT query_id, sum(grade / log2(r + 1)) AS ideal
  FROM (SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS r FROM qrels)
  WHERE r <= 10 GROUP BY query_id
),
relevant AS (
  SELECT query_id, count(*) FILTER (WHERE grade > 0) AS relevant FROM qrels GROUP BY query_id
),
per_ranking AS (
  SELECT g.run_id, g.query_id,
    CASE WHEN coalesce(any_value(i.ideal), 0) > 0
      THEN sum(CASE WHEN g.pos <= 10 THEN g.grade / log2(g.pos + 1) ELSE 0 END) / any_value(i.ideal) ELSE 0.0 END AS ndcg,
    CASE WHEN coalesce(any_value(r.relevant), 0) > 0
      THEN (count(*) FILTER (WHERE g.pos <= 25 AND g.grade > 0)) / least(any_value(r.relevant), 25) ELSE 0.0 END AS recall,
    (count(*) FILTER (WHERE g.pos <= 25 AND g.grade > 0)) / 25.0 AS precision,
    (count(*) FILTER (WHERE g.pos <= 25))::INT AS hits
  FROM graded g LEFT JOIN ideal i USING (query_id) LEFT JOIN relevant r USING (query_id)
  GROUP BY g.run_id, g.query_id
),
per_query AS (
  SELECT q.query_id,
    coalesce((SELECT ndcg FROM per_ranking m WHERE m.run_id = 'bm25' AND m.query_id = q.query_id), 0.0) AS b,
    coalesce((SELECT ndcg FROM per_ranking m WHERE m.run_id = 'hybrid_rrf' AND m.query_id = q.query_id), 0.0) AS c
  FROM queries q
),
summary AS (
  SELECT coalesce(avg(b), 0.0) AS mean_baseline, coalesce(avg(c), 0.0) AS mean_candidate,
    count(*) FILTER (WHERE c - b >= 0.02) AS improved, count(*) FILTER (WHERE c - b <= -0.02) AS worsened
  FROM per_query
)
SELECT 'bm25' AS baseline, 'hybrid_rrf' AS candidate, mean_baseline, mean_candidate,
  mean_candidate - mean_baseline AS delta,
  CASE WHEN abs(mean_candidate - mean_baseline) < 0.02 THEN 'noise'
       WHEN mean_candidate - mean_baseline > 0 THEN 'better' ELSE 'worse' END AS verdict,
  improved, worsened
FROM summary
