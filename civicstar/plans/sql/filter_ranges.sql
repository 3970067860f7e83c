-- Inclusive text ranges on zip code and cycle.
SELECT 'between' AS variant, source_file_name, source_file_row_number FROM individual_contribution
  WHERE zip_code BETWEEN '10000' AND '19999' OR zip_code BETWEEN '90000' AND '96999'
UNION ALL SELECT 'not_between', source_file_name, source_file_row_number FROM individual_contribution
  WHERE zip_code IS NOT NULL AND NOT (zip_code BETWEEN '10000' AND '19999' OR zip_code BETWEEN '90000' AND '96999')
UNION ALL SELECT 'cycle_between', source_file_name, source_file_row_number FROM individual_contribution
  WHERE source_file_year BETWEEN '2016' AND '2020'
