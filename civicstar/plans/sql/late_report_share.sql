-- Per cycle: receipts dated before the cycle began, and their share.
SELECT source_file_year, count(*) AS receipts,
       count(*) FILTER (WHERE year(CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END) < TRY_CAST(source_file_year AS INTEGER) - 1) AS late_receipts,
       count(*) FILTER (WHERE year(CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END) < TRY_CAST(source_file_year AS INTEGER) - 1) / count(*) AS late_share
FROM individual_contribution GROUP BY source_file_year
