-- Per cycle: all/any/true/false of the individual-donor flag.
WITH f AS (SELECT source_file_year, entity_tp = 'IND' AS flag FROM individual_contribution)
SELECT source_file_year, bool_and(flag) AS all_individual, bool_or(flag) AS any_individual,
       count(*) FILTER (WHERE flag) AS true_count, count(*) FILTER (WHERE NOT flag) AS false_count
FROM f GROUP BY 1
