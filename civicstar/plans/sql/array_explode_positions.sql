-- Embeddings unnested with 1-based positions.
SELECT vec_id, CAST(position AS INTEGER) AS position, element FROM (
  SELECT vec_id, unnest(CASE WHEN len(embedding) > 0 THEN embedding ELSE [NULL::FLOAT] END) AS element,
         unnest(generate_series(1, greatest(coalesce(len(embedding), 0), 1))) AS position
  FROM embeddings)
