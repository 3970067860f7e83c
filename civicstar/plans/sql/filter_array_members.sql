-- Committee name-word filters: any/all listed words and negations.
WITH w AS (SELECT source_file_name, source_file_row_number, source_file_year, string_split(cmte_nm, ' ') AS words, string_split(cmte_st1, ' ') AS street_words FROM committee)
SELECT 'has_any' AS variant, source_file_name, source_file_row_number FROM w WHERE list_has_any(words, ['PAC', 'FUND'])
UNION ALL SELECT 'not_has_any', source_file_name, source_file_row_number FROM w WHERE words IS NOT NULL AND NOT list_has_any(words, ['PAC', 'FUND'])
UNION ALL SELECT 'has_all', source_file_name, source_file_row_number FROM w WHERE list_has_all(words, ['FOR', 'CONGRESS'])
UNION ALL SELECT 'not_has_all', source_file_name, source_file_row_number FROM w WHERE words IS NOT NULL AND NOT list_has_all(words, ['FOR', 'CONGRESS'])
