-- The receipts table with cycle 2024 reloaded at a new load time.
SELECT * REPLACE (CASE WHEN source_file_year = '2024' THEN TIMESTAMP '2027-01-01 00:00:00'
                       ELSE ingest_timestamp END AS ingest_timestamp)
FROM individual_contribution
