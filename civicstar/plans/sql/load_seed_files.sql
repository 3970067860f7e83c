-- Declared tests of each code list.
WITH lists AS (
    SELECT list_name, 'code' AS column_name, nullif(code, '') AS value FROM code_list
    UNION ALL SELECT list_name, 'name', nullif(name, '') FROM code_list
),
counts AS (SELECT list_name, column_name, value, count(*) AS n FROM lists GROUP BY ALL)
SELECT list_name, column_name, 'not_null' AS test, coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS failures
FROM counts GROUP BY list_name, column_name
UNION ALL
SELECT list_name, column_name, 'unique', count(*) FILTER (WHERE value IS NOT NULL AND n > 1)
FROM counts GROUP BY list_name, column_name
