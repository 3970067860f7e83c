-- Per embedding: median, MAD, mode and entropy of the elements.
WITH e AS (SELECT vec_id, CAST(x AS DOUBLE) AS x FROM (SELECT vec_id, unnest(embedding) AS x FROM embeddings) WHERE x IS NOT NULL),
m AS (SELECT vec_id, median(x) AS med FROM e GROUP BY 1),
d AS (SELECT e.vec_id, median(abs(e.x - m.med)) AS mad FROM e JOIN m USING (vec_id) GROUP BY 1),
k AS (SELECT vec_id, x, count(*) AS n FROM e GROUP BY 1, 2),
mo AS (SELECT vec_id, arg_min(x, [-n, x]) AS mode,
              log2(sum(n)) - sum(n * log2(n)) / sum(n) AS entropy FROM k GROUP BY 1)
SELECT em.vec_id, m.med AS median, d.mad AS mad, mo.mode AS mode, coalesce(mo.entropy, 0.0) AS entropy
FROM embeddings em LEFT JOIN m USING (vec_id) LEFT JOIN d USING (vec_id) LEFT JOIN mo USING (vec_id)
