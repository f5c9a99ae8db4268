-- Latency percentiles per strategy and index over distinct requests.
WITH
once AS (
  SELECT * FROM query_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT strategy, index_name, count(*) AS requests, count(*) FILTER (WHERE status = 'error') AS errors,
  quantile_cont(latency_ms, 0.5) FILTER (WHERE status = 'ok') AS p50,
  quantile_cont(latency_ms, 0.95) FILTER (WHERE status = 'ok') AS p95,
  quantile_cont(latency_ms, 0.99) FILTER (WHERE status = 'ok') AS p99,
  max(latency_ms) FILTER (WHERE status = 'ok') AS max_ms
FROM once GROUP BY strategy, index_name
