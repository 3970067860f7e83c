-- Missing and repeated lines of each loaded file.
WITH loaded AS (
    SELECT 'candidate' AS table_name, source_file_name, source_file_year, source_file_row_number AS line, ingest_timestamp FROM candidate
    UNION ALL SELECT 'committee' AS table_name, source_file_name, source_file_year, source_file_row_number AS line, ingest_timestamp FROM committee
    UNION ALL SELECT 'candidate_committee' AS table_name, source_file_name, source_file_year, source_file_row_number AS line, ingest_timestamp FROM candidate_committee
    UNION ALL SELECT 'committee_contribution' AS table_name, source_file_name, source_file_year, source_file_row_number AS line, ingest_timestamp FROM committee_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, source_file_name, source_file_year, source_file_row_number AS line, ingest_timestamp FROM individual_contribution
),
lines AS (
    SELECT table_name, source_file_name, source_file_year, line, count(*) AS n, max(ingest_timestamp) AS loaded,
           line - coalesce(lag(line) OVER (PARTITION BY table_name, source_file_name, source_file_year
                                           ORDER BY line), 0) - 1 AS gap
    FROM loaded GROUP BY table_name, source_file_name, source_file_year, line
)
SELECT table_name, source_file_name, source_file_year, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS line_count,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, max(line) - count(*) AS missing_lines,
       max(gap) AS longest_gap, CAST(max(loaded) AS DATE) AS load_date,
       CASE WHEN sum(n) > count(*) THEN 'repeated' WHEN max(line) > count(*) THEN 'gaps' ELSE 'ok' END AS status
FROM lines GROUP BY table_name, source_file_name, source_file_year
