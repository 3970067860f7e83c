-- Code dimensions: dense id by code within each list.
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY code) AS BIGINT) AS id,
       code, name, explanation, CAST(NULL AS TIMESTAMP) AS updated_at
FROM code_list
