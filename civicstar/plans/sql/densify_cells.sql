-- Every entity type x cycle cell; empty cells NULL.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution),
c AS (SELECT entity_tp, source_file_year, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
      FROM receipts GROUP BY 1, 2),
r AS (SELECT DISTINCT entity_tp FROM receipts), y AS (SELECT DISTINCT source_file_year FROM receipts)
SELECT r.entity_tp, y.source_file_year, c.row_count, c.amount_sum
FROM r CROSS JOIN y LEFT JOIN c ON r.entity_tp IS NOT DISTINCT FROM c.entity_tp
  AND y.source_file_year IS NOT DISTINCT FROM c.source_file_year
