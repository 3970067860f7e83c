-- Individual donors' receipts by state and cycle.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT state, source_file_year, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum,
       avg(CAST(amount AS DOUBLE)) AS amount_avg
FROM receipts WHERE entity_tp IN ('IND') 
GROUP BY state, source_file_year
ORDER BY state NULLS FIRST, source_file_year NULLS FIRST
