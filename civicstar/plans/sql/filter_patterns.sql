-- Employer patterns, negated patterns keeping NULLs, case-free patterns.
SELECT 'like' AS variant, source_file_name, source_file_row_number FROM individual_contribution WHERE employer LIKE 'SELF%' OR employer LIKE '%HOSPITAL'
UNION ALL SELECT 'not_like', source_file_name, source_file_row_number FROM individual_contribution
  WHERE employer IS NULL OR NOT (employer LIKE 'SELF%' OR employer LIKE '%HOSPITAL')
UNION ALL SELECT 'like_nocase', source_file_name, source_file_row_number FROM individual_contribution
  WHERE lower(employer) LIKE 'self%' OR lower(employer) LIKE '%hospital'
UNION ALL SELECT 'like_number', source_file_name, source_file_row_number FROM individual_contribution
  WHERE CAST(source_file_row_number AS VARCHAR) LIKE '1%'
