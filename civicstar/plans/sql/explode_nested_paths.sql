-- Every pair of a name word and a street word of each committee row.
WITH w AS (SELECT source_file_name, source_file_row_number, source_file_year, string_split(cmte_nm, ' ') AS words, string_split(cmte_st1, ' ') AS street_words FROM committee),
n AS (SELECT source_file_name, source_file_row_number, source_file_year, street_words,
             unnest(CASE WHEN len(words) > 0 THEN words ELSE [NULL] END) AS name_word,
             unnest(generate_series(1, greatest(coalesce(len(words), 0), 1))) AS name_pos FROM w),
s AS (SELECT source_file_name, source_file_row_number, source_file_year, name_pos, name_word,
             unnest(CASE WHEN len(street_words) > 0 THEN street_words ELSE [NULL] END) AS street_word,
             unnest(generate_series(1, greatest(coalesce(len(street_words), 0), 1))) AS street_pos FROM n)
SELECT source_file_name, source_file_row_number, source_file_year, CAST(name_pos AS INTEGER) AS name_pos, name_word,
       CAST(street_pos AS INTEGER) AS street_pos, street_word FROM s
