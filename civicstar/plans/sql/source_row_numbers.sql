-- Gap-free positions of the 'CA' receipts by file and line.
SELECT CAST(row_number() OVER (ORDER BY source_file_name, source_file_row_number) AS BIGINT) AS row_number,
       source_file_name, source_file_row_number
FROM individual_contribution WHERE state = 'CA'
