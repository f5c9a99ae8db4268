-- The newest vector per (content, model), with a zero flag.
WITH
compacted AS (
  SELECT content_hash, model, embedding, created_at,
    CASE WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 1 ELSE 0 END AS zero
  FROM embedding_cache
  QUALIFY row_number() OVER (PARTITION BY content_hash, model ORDER BY created_at DESC) = 1
)
SELECT content_hash, model, embedding, created_at, zero FROM compacted
