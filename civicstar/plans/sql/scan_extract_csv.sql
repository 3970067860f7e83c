-- Extracts with a preamble, columns placed by each file's header.
WITH split AS (
    SELECT file_name, line_no, line,
           list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1), lambda x:
               CASE WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END)
               AS fields
    FROM landed_line WHERE file_name LIKE 'extracts/%'
),
headers AS (
    SELECT file_name, list_transform(fields, lambda x: trim(regexp_replace(lower(x), '[^a-z0-9]+', '_', 'g'), '_')) AS names
    FROM split WHERE line_no = 4
),
texts AS (
    SELECT file_name, line_no, CASE WHEN fields[list_position(names, 'committee_id')] NOT IN ('', 'n/a') THEN fields[list_position(names, 'committee_id')] END AS committee_id, CASE WHEN fields[list_position(names, 'state')] NOT IN ('', 'n/a') THEN fields[list_position(names, 'state')] END AS state, CASE WHEN fields[list_position(names, 'amount_usd')] NOT IN ('', 'n/a') THEN fields[list_position(names, 'amount_usd')] END AS amount,
           CASE WHEN fields[list_position(names, 'receipt_date')] NOT IN ('', 'n/a') THEN fields[list_position(names, 'receipt_date')] END AS day, CASE WHEN fields[list_position(names, 'note')] NOT IN ('', 'n/a') THEN fields[list_position(names, 'note')] END AS note
    FROM split JOIN headers USING (file_name) WHERE line_no > 4 AND line <> ''
)
SELECT file_name, line_no, committee_id, state,
       CASE WHEN regexp_full_match(amount, '-?[0-9]+(,[0-9]{1,2})?')
            THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(12,2)) END AS amount_usd,
       CASE WHEN regexp_full_match(day, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
            THEN CAST(try_strptime(day, '%d.%m.%Y') AS DATE) END AS receipt_date, note
FROM texts
