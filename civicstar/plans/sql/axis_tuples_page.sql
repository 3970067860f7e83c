-- Distinct (state, entity type) tuples 101-200 with the tuple count.
WITH t AS (SELECT DISTINCT state, entity_tp FROM individual_contribution),
n AS (SELECT count(*) AS tuple_count FROM t)
SELECT state, entity_tp, tuple_count FROM t, n
ORDER BY state NULLS FIRST, entity_tp NULLS FIRST LIMIT 100 OFFSET 100
