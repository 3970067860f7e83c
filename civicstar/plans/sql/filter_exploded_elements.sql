-- Committee name words starting with 'F', with their positions.
WITH w AS (SELECT source_file_name, source_file_row_number, source_file_year, string_split(cmte_nm, ' ') AS words, string_split(cmte_st1, ' ') AS street_words FROM committee), e AS (SELECT source_file_name, source_file_row_number, unnest(words) AS word, unnest(generate_series(1, len(words))) AS position FROM w)
SELECT source_file_name, source_file_row_number, CAST(position AS INTEGER) AS position, word FROM e WHERE word LIKE 'F%'
