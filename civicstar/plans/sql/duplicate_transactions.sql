-- Transaction ids occurring more than once within a cycle.
SELECT source_file_year, sub_id, count(*) AS rows,
       count(DISTINCT (source_file_name, source_file_row_number)) AS source_lines
FROM individual_contribution WHERE sub_id IS NOT NULL
GROUP BY source_file_year, sub_id HAVING count(*) > 1
