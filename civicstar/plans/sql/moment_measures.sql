-- Per cycle: sample moments of amounts and the geometric mean of positive amounts.
WITH receipts AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution), x AS (SELECT source_file_year, CAST(amount AS DOUBLE) AS a FROM receipts),
m AS (SELECT source_file_year, count(a) AS n, avg(a) AS mean FROM x GROUP BY 1),
c AS (SELECT x.source_file_year, m.n, avg(power(a - mean, 2)) AS m2, avg(power(a - mean, 3)) AS m3,
             avg(power(a - mean, 4)) AS m4, stddev_samp(a) AS sd, var_samp(a) AS v,
             exp(avg(CASE WHEN a > 0 THEN ln(a) END)) AS g
      FROM x JOIN m USING (source_file_year) GROUP BY x.source_file_year, m.n)
SELECT source_file_year, sd AS amount_stdev, v AS amount_variance,
       CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS amount_skewness,
       CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3)) END AS amount_kurtosis,
       g AS positive_geomean
FROM c
