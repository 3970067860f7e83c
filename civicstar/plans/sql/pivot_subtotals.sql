-- Cycle and state rows with totals, mask and totals after members.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT source_file_year, state,
       CAST(grouping(source_file_year) * 2 + grouping(state) AS INTEGER) AS totals_mask,
       count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts
GROUP BY GROUPING SETS ((), (source_file_year), (source_file_year, state))
ORDER BY grouping(source_file_year), source_file_year NULLS FIRST, grouping(state), state NULLS FIRST
