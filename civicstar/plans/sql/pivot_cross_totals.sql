-- Entity type by amendment indicator with row, column and corner totals.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT entity_tp, amndt_ind, CAST(grouping(entity_tp) AS INTEGER) AS row_mask,
       CAST(grouping(amndt_ind) AS INTEGER) AS column_mask, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY CUBE (entity_tp, amndt_ind)
