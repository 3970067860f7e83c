-- Median, MAD and state entropy at every level of the cycle/state pivot.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution),
x AS (SELECT source_file_year, state, CAST(amount AS DOUBLE) AS a, state AS sv, 0 AS totals_mask FROM receipts
      UNION ALL SELECT source_file_year, NULL, CAST(amount AS DOUBLE), state, 1 FROM receipts
      UNION ALL SELECT NULL, NULL, CAST(amount AS DOUBLE), state, 3 FROM receipts),
m AS (SELECT source_file_year, state, totals_mask, median(a) AS med FROM x GROUP BY ALL),
d AS (SELECT x.source_file_year, x.state, x.totals_mask, median(abs(x.a - m.med)) AS mad
      FROM x JOIN m ON x.source_file_year IS NOT DISTINCT FROM m.source_file_year
        AND x.state IS NOT DISTINCT FROM m.state AND x.totals_mask = m.totals_mask GROUP BY ALL),
k AS (SELECT source_file_year, state, totals_mask, sv, count(*) AS n FROM x WHERE sv IS NOT NULL GROUP BY ALL),
e AS (SELECT source_file_year, state, totals_mask, log2(sum(n)) - sum(n * log2(n)) / sum(n) AS ent FROM k GROUP BY ALL)
SELECT m.source_file_year, m.state, m.totals_mask, m.med AS amount_median, d.mad AS amount_mad,
       coalesce(e.ent, 0.0) AS state_entropy
FROM m JOIN d ON m.source_file_year IS NOT DISTINCT FROM d.source_file_year
  AND m.state IS NOT DISTINCT FROM d.state AND m.totals_mask = d.totals_mask
LEFT JOIN e ON m.source_file_year IS NOT DISTINCT FROM e.source_file_year
  AND m.state IS NOT DISTINCT FROM e.state AND m.totals_mask = e.totals_mask
