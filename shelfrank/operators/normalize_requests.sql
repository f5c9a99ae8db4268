-- Requests validated with defaults filled, or an error.
WITH
req AS (
  SELECT request_id::BIGINT AS request_id, regexp_replace(query, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS q, regexp_replace(strategy, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS s, regexp_replace(class, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS cls,
    min_rating AS mr, min_reviews AS mv, k AS kk FROM search_requests
),
checked AS (
  SELECT *,
    CASE WHEN coalesce(q, '') = '' THEN 'missing required parameter "query"'
         WHEN mr <> '' AND NOT regexp_matches(mr, '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$') THEN 'min_rating must be a number'
         WHEN mv <> '' AND (NOT regexp_matches(mv, '^[+-]?[0-9]+$') OR TRY_CAST(mv AS INT) IS NULL)
           THEN 'min_reviews must be an integer'
         WHEN kk <> '' AND (NOT regexp_matches(kk, '^[+-]?[0-9]+$') OR TRY_CAST(kk AS INT) IS NULL OR TRY_CAST(kk AS INT) <= 0)
           THEN 'k must be a positive integer'
         WHEN coalesce(nullif(s, ''), 'vector') NOT IN ('text', 'vector', 'hybrid')
           THEN 'unknown strategy "' || s || '" (want text, vector, or hybrid)' END AS error
  FROM req
),
normalized AS (
  SELECT request_id,
    CASE WHEN error IS NULL THEN q END AS query,
    CASE WHEN error IS NULL THEN coalesce(nullif(s, ''), 'vector') END AS strategy,
    CASE WHEN error IS NULL THEN cls END AS class,
    CASE WHEN error IS NULL THEN CASE WHEN mr = '' THEN 0.0 ELSE TRY_CAST(mr AS DOUBLE) END END AS min_rating,
    CASE WHEN error IS NULL THEN CASE WHEN mv = '' THEN 0 ELSE TRY_CAST(mv AS INT) END END AS min_reviews,
    CASE WHEN error IS NULL THEN CASE WHEN kk = '' THEN 10 ELSE TRY_CAST(kk AS INT) END END AS k,
    error
  FROM checked
)
SELECT request_id, query, strategy, class, min_rating, min_reviews, k, error FROM normalized
