-- Per cycle, one row per measure.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution), m AS (SELECT source_file_year, CAST(count(*) AS DOUBLE) AS row_count,
                      CAST(sum(amount) AS DOUBLE) AS amount_sum, avg(CAST(amount AS DOUBLE)) AS amount_avg
               FROM receipts GROUP BY 1)
SELECT source_file_year, 'row_count' AS measure, row_count AS value FROM m
UNION ALL SELECT source_file_year, 'amount_sum', amount_sum FROM m
UNION ALL SELECT source_file_year, 'amount_avg', amount_avg FROM m
