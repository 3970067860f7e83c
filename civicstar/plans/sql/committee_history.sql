-- Periods of unchanged committee attributes.
WITH latest AS (
    SELECT DISTINCT ON (cmte_id, source_file_year) * FROM committee WHERE cmte_id IS NOT NULL
    ORDER BY source_file_name DESC, source_file_row_number DESC
),
attributes AS (
    SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'cmte_nm' AS attribute, trim(cmte_nm) AS value FROM latest
    UNION ALL SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'tres_nm' AS attribute, trim(tres_nm) AS value FROM latest
    UNION ALL SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'cmte_dsgn' AS attribute, trim(cmte_dsgn) AS value FROM latest
    UNION ALL SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'cmte_tp' AS attribute, trim(cmte_tp) AS value FROM latest
    UNION ALL SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'cmte_pty_affiliation' AS attribute, trim(cmte_pty_affiliation) AS value FROM latest
    UNION ALL SELECT cmte_id, CAST(source_file_year AS INTEGER) AS cycle, 'cand_id' AS attribute, trim(cand_id) AS value FROM latest
),
marked AS (
    SELECT *, lag(value) OVER w AS earlier,
           coalesce(lag(cycle) OVER w = cycle - 2 AND value IS NOT DISTINCT FROM lag(value) OVER w, false) AS goes_on
    FROM attributes WINDOW w AS (PARTITION BY cmte_id, attribute ORDER BY cycle)
),
periods AS (
    SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY cmte_id, attribute ORDER BY cycle) AS period
    FROM marked
)
SELECT cmte_id, attribute, CAST(min(cycle) AS VARCHAR) AS valid_from, CAST(max(cycle) AS VARCHAR) AS valid_to,
       any_value(value) AS value, max(earlier) FILTER (WHERE NOT goes_on) AS previous_value,
       max(cycle) = (SELECT max(CAST(source_file_year AS INTEGER)) FROM committee) AS is_current
FROM periods GROUP BY cmte_id, attribute, period
