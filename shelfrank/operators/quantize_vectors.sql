-- 8-bit codes per cached vector after subtracting its model's mean vector.
WITH
compacted AS (
  SELECT content_hash, model, embedding, created_at,
    CASE WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 1 ELSE 0 END AS zero
  FROM embedding_cache
  QUALIFY row_number() OVER (PARTITION BY content_hash, model ORDER BY created_at DESC) = 1
),
elems AS (
  SELECT content_hash, model, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS i
  FROM compacted WHERE zero = 0
),
centre AS (
  SELECT model, i, avg(x) AS m FROM elems GROUP BY model, i
),
centred AS (
  SELECT e.content_hash, e.model, e.i, e.x - c.m AS y FROM elems e JOIN centre c USING (model, i)
),
bounds AS (
  SELECT content_hash, model, min(y) AS lo, max(y) AS hi FROM centred GROUP BY content_hash, model
)
SELECT b.content_hash, b.model, b.lo, b.hi,
  list((CASE WHEN b.hi > b.lo THEN round(255.0 * (c.y - b.lo) / (b.hi - b.lo)) - 128 ELSE -128 END)::TINYINT ORDER BY c.i) AS codes
FROM bounds b JOIN centred c USING (content_hash, model)
GROUP BY b.content_hash, b.model, b.lo, b.hi
