-- Served queries that found nothing, with request counts.
WITH
once AS (
  SELECT * FROM query_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
grouped AS (
  SELECT lower(regexp_replace(coalesce(query, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS query, count(*) AS requests,
    count(*) FILTER (WHERE n_hits = 0) AS zero_hit_requests
  FROM once WHERE status = 'ok' GROUP BY 1
)
SELECT query, requests, zero_hit_requests, zero_hit_requests / requests AS zero_hit_share FROM grouped WHERE zero_hit_requests > 0
