-- Per cycle: counts, distinct committees, amount sum/avg/min/max, raw date range.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT source_file_year, count(*) AS row_count, count(state) AS state_count,
       count(DISTINCT cmte_id) AS committee_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum, avg(CAST(amount AS DOUBLE)) AS amount_avg,
       min(amount) AS amount_min, max(amount) AS amount_max,
       min(transaction_dt) AS date_min, max(transaction_dt) AS date_max
FROM receipts GROUP BY source_file_year
