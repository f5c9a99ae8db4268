-- Per model: repeats, zero vectors, wrong widths, vectors off unit length.
WITH
dims AS (
  SELECT model, max(dims) AS dims FROM index_configs GROUP BY model
),
rows AS (
  SELECT c.model, c.content_hash, len(c.embedding) AS width, d.dims,
    list_bool_and(list_transform(c.embedding, lambda x: x = 0)) AS is_zero,
    sqrt(list_sum(list_transform(c.embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM embedding_cache c LEFT JOIN dims d USING (model)
)
SELECT model, count(*) AS n_rows, count(DISTINCT content_hash) AS pairs,
  count(*) - count(DISTINCT content_hash) AS repeated,
  count(*) FILTER (WHERE is_zero) AS zero,
  count(*) FILTER (WHERE dims IS NULL OR width <> dims) AS wrong_width,
  count(*) FILTER (WHERE NOT is_zero AND abs(norm - 1) > 1e-3) AS off_unit
FROM rows GROUP BY model
