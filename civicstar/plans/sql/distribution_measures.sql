-- Per entity type: exact median and MAD of amounts, most frequent state.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution),
m AS (SELECT entity_tp, median(CAST(amount AS DOUBLE)) AS med FROM receipts GROUP BY 1),
d AS (SELECT r.entity_tp, median(abs(CAST(r.amount AS DOUBLE) - m.med)) AS mad
      FROM receipts r JOIN m ON r.entity_tp IS NOT DISTINCT FROM m.entity_tp GROUP BY 1),
s AS (SELECT entity_tp, state, count(*) AS n FROM receipts WHERE state IS NOT NULL GROUP BY 1, 2),
md AS (SELECT entity_tp, arg_min(state, [-n, 0]) AS st FROM
       (SELECT entity_tp, state, n, row_number() OVER (PARTITION BY entity_tp ORDER BY n DESC, state) AS rk FROM s)
       WHERE rk = 1 GROUP BY 1)
SELECT m.entity_tp, m.med AS amount_median, d.mad AS amount_mad, md.st AS state_mode
FROM m JOIN d ON m.entity_tp IS NOT DISTINCT FROM d.entity_tp
LEFT JOIN md ON m.entity_tp IS NOT DISTINCT FROM md.entity_tp
