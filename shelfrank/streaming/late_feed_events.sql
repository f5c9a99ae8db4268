-- Feed events preceded in seq order by a newer change of the same product.
WITH
events AS (
  SELECT seq, regexp_replace(product_id, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS product_id, op, event_ts FROM product_feed
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
marked AS (
  SELECT *, max(event_ts) OVER (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_ts
  FROM events
)
SELECT seq, product_id, op, event_ts, newer_ts FROM marked WHERE newer_ts > event_ts
