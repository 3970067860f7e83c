-- Per embedding: length, sorted copy, distinct elements and basic statistics.
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS length, list_sort(embedding, 'ASC', 'NULLS LAST') AS sorted,
       list_sort(list_distinct(list_filter(embedding, lambda x: x IS NOT NULL))) AS unique,
       CAST(len(list_distinct(list_filter(embedding, lambda x: x IS NOT NULL))) AS INTEGER) AS unique_length,
       CAST(len(list_filter(embedding, lambda x: x IS NOT NULL)) AS INTEGER) AS value_count,
       list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE))) AS sum,
       list_avg(list_transform(embedding, lambda x: CAST(x AS DOUBLE))) AS avg,
       list_min(embedding) AS min, list_max(embedding) AS max
FROM embeddings
