-- Per cycle: entropy of entity types and an entity type histogram.
WITH k AS (SELECT source_file_year, entity_tp, count(*) AS n FROM individual_contribution
           WHERE entity_tp IS NOT NULL GROUP BY 1, 2),
e AS (SELECT source_file_year, log2(sum(n)) - sum(n * log2(n)) / sum(n) AS ent,
             map_from_entries(list(struct_pack(k := entity_tp, v := n) ORDER BY entity_tp)) AS h
      FROM k GROUP BY 1),
y AS (SELECT DISTINCT source_file_year FROM individual_contribution)
SELECT y.source_file_year, coalesce(e.ent, 0.0) AS entity_entropy,
       coalesce(e.h, MAP {}) AS entity_histogram
FROM y LEFT JOIN e USING (source_file_year)
