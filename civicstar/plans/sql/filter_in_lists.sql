-- State list filters with their NULL rules.
SELECT 'in' AS variant, source_file_name, source_file_row_number FROM individual_contribution WHERE state IN ('CA', 'NY')
UNION ALL SELECT 'in_null', source_file_name, source_file_row_number FROM individual_contribution WHERE state IN ('CA', 'NY') OR state IS NULL
UNION ALL SELECT 'not_in', source_file_name, source_file_row_number FROM individual_contribution WHERE state IS NULL OR state NOT IN ('CA', 'NY')
UNION ALL SELECT 'not_in_null', source_file_name, source_file_row_number FROM individual_contribution WHERE state IS NOT NULL AND state NOT IN ('CA', 'NY')
