-- Queries with non-blank trimmed id and text.
WITH
queries AS (
  SELECT regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query_id, regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS query FROM search_queries
  WHERE regexp_replace(query_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> '' AND regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') <> ''
)
SELECT query_id, query FROM queries
