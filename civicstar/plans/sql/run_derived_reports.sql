-- Receipts by values derived from their columns.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT 'load_date' AS report, strftime(ingest_timestamp, '%Y-%m-%d') AS member, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY member
UNION ALL
SELECT 'load_hour' AS report, CAST(hour(ingest_timestamp) AS VARCHAR) AS member, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY member
UNION ALL
SELECT 'load_epoch' AS report, CAST(epoch_ms(ingest_timestamp) AS VARCHAR) AS member, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY member
UNION ALL
SELECT 'receipt_month' AS report, strftime(CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END, '%b') AS member, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY member
UNION ALL
SELECT 'employer_hash' AS report, sha256(employer) AS member, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum
FROM receipts GROUP BY member
