-- Median receipt date and zip code per committee and cycle.
WITH days AS (
    SELECT cmte_id, source_file_year, zip_code, CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END AS day
    FROM individual_contribution
),
sorted AS (
    SELECT cmte_id, source_file_year, list_sort(list(day) FILTER (WHERE day IS NOT NULL)) AS d,
           list_sort(list(zip_code) FILTER (WHERE zip_code IS NOT NULL)) AS z
    FROM days GROUP BY cmte_id, source_file_year
)
SELECT cmte_id, source_file_year, coalesce(len(d), 0) AS dated,
       d[(len(d) + 1) // 2] + CAST((d[len(d) // 2 + 1] - d[(len(d) + 1) // 2]) // 2 AS INTEGER) AS median_date,
       z[(len(z) + 1) // 2] AS median_zip_code
FROM sorted
