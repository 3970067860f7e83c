-- Per embedding, on 'element is positive': all, any, true and false counts.
WITH f AS (SELECT vec_id, list_transform(embedding, lambda x: x > 0) AS flags FROM embeddings),
k AS (SELECT vec_id, flags, list_filter(flags, lambda f: f IS NOT NULL) AS known FROM f)
SELECT vec_id,
       CASE WHEN flags IS NOT NULL THEN len(list_filter(known, lambda f: NOT f)) = 0 END AS all_true,
       CASE WHEN flags IS NOT NULL THEN len(list_filter(known, lambda f: f)) > 0 END AS any_true,
       CASE WHEN flags IS NOT NULL THEN CAST(len(list_filter(known, lambda f: f)) AS INTEGER) END AS count_true,
       CASE WHEN flags IS NOT NULL THEN CAST(len(list_filter(known, lambda f: NOT f)) AS INTEGER) END AS count_false
FROM k
