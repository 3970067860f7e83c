-- Crosstab: states down, one summed-amount column per cycle.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution)
SELECT state,
       CAST(sum(amount) FILTER (WHERE source_file_year = '2000') AS DECIMAL(20,2)) AS "2000",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2002') AS DECIMAL(20,2)) AS "2002",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2004') AS DECIMAL(20,2)) AS "2004",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2006') AS DECIMAL(20,2)) AS "2006",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2008') AS DECIMAL(20,2)) AS "2008",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2010') AS DECIMAL(20,2)) AS "2010",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2012') AS DECIMAL(20,2)) AS "2012",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2014') AS DECIMAL(20,2)) AS "2014",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2016') AS DECIMAL(20,2)) AS "2016",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2018') AS DECIMAL(20,2)) AS "2018",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2020') AS DECIMAL(20,2)) AS "2020",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2022') AS DECIMAL(20,2)) AS "2022",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2024') AS DECIMAL(20,2)) AS "2024",
       CAST(sum(amount) FILTER (WHERE source_file_year = '2026') AS DECIMAL(20,2)) AS "2026"
FROM receipts GROUP BY state ORDER BY state NULLS FIRST
