-- Per embedding: sample moments and geometric mean of the elements.
WITH v AS (SELECT vec_id, list_transform(list_filter(embedding, lambda x: x IS NOT NULL), lambda x: CAST(x AS DOUBLE)) AS v FROM embeddings),
m AS (SELECT vec_id, v, len(v) AS n, CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) END AS mean FROM v),
c AS (SELECT vec_id, n, v, mean,
             list_sum(list_transform(v, lambda x: power(x - mean, 2))) AS s2,
             list_sum(list_transform(v, lambda x: power(x - mean, 3))) AS s3,
             list_sum(list_transform(v, lambda x: power(x - mean, 4))) AS s4 FROM m)
SELECT vec_id,
       CASE WHEN n >= 2 THEN sqrt(s2 / (n - 1)) END AS stdev,
       CASE WHEN n >= 2 THEN s2 / (n - 1) END AS variance,
       CASE WHEN n >= 3 AND s2 / n > 0 THEN (s3 / n) / power(s2 / n, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
       CASE WHEN n >= 4 AND s2 / n > 0 THEN ((n + 1) * ((s4 / n) / ((s2 / n) * (s2 / n)) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3)) END AS kurtosis,
       CASE WHEN n = 0 OR v IS NULL OR list_min(v) < 0 THEN NULL WHEN list_min(v) = 0 THEN 0.0
            ELSE exp(list_sum(list_transform(v, lambda x: ln(x))) / n) END AS geomean
FROM c
