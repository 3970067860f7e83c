-- Well-formed lines of the landed individual files as raw rows.
WITH width AS (SELECT len(string_split(line, ',')) AS w FROM feed_line
                 WHERE file_name = 'landing/indiv_header_file.csv'),
lines AS (SELECT file_name, regexp_extract(file_name, '[^/]+$') AS base, line_no, line FROM feed_line
          WHERE regexp_matches(regexp_extract(file_name, '[^/]+$'), '^indiv[0-9][0-9].*\.txt$')),
parsed AS (SELECT *, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^|"][^|]*|)(?:\|(?:"(?:[^"]|"")*"|[^|"][^|]*|))*') AS quote_ok,
                  regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS toks,
                  len(string_split(line, '|')) AS naive
           FROM lines WHERE line <> '')
SELECT CASE WHEN (CASE WHEN trim(toks[1]) LIKE '"%"' AND length(trim(toks[1])) >= 2 THEN replace(substr(trim(toks[1]), 2, length(trim(toks[1])) - 2), '""', '"') ELSE trim(toks[1]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[1]) LIKE '"%"' AND length(trim(toks[1])) >= 2 THEN replace(substr(trim(toks[1]), 2, length(trim(toks[1])) - 2), '""', '"') ELSE trim(toks[1]) END) END AS cmte_id, CASE WHEN (CASE WHEN trim(toks[2]) LIKE '"%"' AND length(trim(toks[2])) >= 2 THEN replace(substr(trim(toks[2]), 2, length(trim(toks[2])) - 2), '""', '"') ELSE trim(toks[2]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[2]) LIKE '"%"' AND length(trim(toks[2])) >= 2 THEN replace(substr(trim(toks[2]), 2, length(trim(toks[2])) - 2), '""', '"') ELSE trim(toks[2]) END) END AS amndt_ind, CASE WHEN (CASE WHEN trim(toks[3]) LIKE '"%"' AND length(trim(toks[3])) >= 2 THEN replace(substr(trim(toks[3]), 2, length(trim(toks[3])) - 2), '""', '"') ELSE trim(toks[3]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[3]) LIKE '"%"' AND length(trim(toks[3])) >= 2 THEN replace(substr(trim(toks[3]), 2, length(trim(toks[3])) - 2), '""', '"') ELSE trim(toks[3]) END) END AS rpt_tp, CASE WHEN (CASE WHEN trim(toks[4]) LIKE '"%"' AND length(trim(toks[4])) >= 2 THEN replace(substr(trim(toks[4]), 2, length(trim(toks[4])) - 2), '""', '"') ELSE trim(toks[4]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[4]) LIKE '"%"' AND length(trim(toks[4])) >= 2 THEN replace(substr(trim(toks[4]), 2, length(trim(toks[4])) - 2), '""', '"') ELSE trim(toks[4]) END) END AS transaction_pgi, CASE WHEN (CASE WHEN trim(toks[5]) LIKE '"%"' AND length(trim(toks[5])) >= 2 THEN replace(substr(trim(toks[5]), 2, length(trim(toks[5])) - 2), '""', '"') ELSE trim(toks[5]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[5]) LIKE '"%"' AND length(trim(toks[5])) >= 2 THEN replace(substr(trim(toks[5]), 2, length(trim(toks[5])) - 2), '""', '"') ELSE trim(toks[5]) END) END AS image_num, CASE WHEN (CASE WHEN trim(toks[6]) LIKE '"%"' AND length(trim(toks[6])) >= 2 THEN replace(substr(trim(toks[6]), 2, length(trim(toks[6])) - 2), '""', '"') ELSE trim(toks[6]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[6]) LIKE '"%"' AND length(trim(toks[6])) >= 2 THEN replace(substr(trim(toks[6]), 2, length(trim(toks[6])) - 2), '""', '"') ELSE trim(toks[6]) END) END AS transaction_tp, CASE WHEN (CASE WHEN trim(toks[7]) LIKE '"%"' AND length(trim(toks[7])) >= 2 THEN replace(substr(trim(toks[7]), 2, length(trim(toks[7])) - 2), '""', '"') ELSE trim(toks[7]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[7]) LIKE '"%"' AND length(trim(toks[7])) >= 2 THEN replace(substr(trim(toks[7]), 2, length(trim(toks[7])) - 2), '""', '"') ELSE trim(toks[7]) END) END AS entity_tp, CASE WHEN (CASE WHEN trim(toks[8]) LIKE '"%"' AND length(trim(toks[8])) >= 2 THEN replace(substr(trim(toks[8]), 2, length(trim(toks[8])) - 2), '""', '"') ELSE trim(toks[8]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[8]) LIKE '"%"' AND length(trim(toks[8])) >= 2 THEN replace(substr(trim(toks[8]), 2, length(trim(toks[8])) - 2), '""', '"') ELSE trim(toks[8]) END) END AS name, CASE WHEN (CASE WHEN trim(toks[9]) LIKE '"%"' AND length(trim(toks[9])) >= 2 THEN replace(substr(trim(toks[9]), 2, length(trim(toks[9])) - 2), '""', '"') ELSE trim(toks[9]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[9]) LIKE '"%"' AND length(trim(toks[9])) >= 2 THEN replace(substr(trim(toks[9]), 2, length(trim(toks[9])) - 2), '""', '"') ELSE trim(toks[9]) END) END AS city, CASE WHEN (CASE WHEN trim(toks[10]) LIKE '"%"' AND length(trim(toks[10])) >= 2 THEN replace(substr(trim(toks[10]), 2, length(trim(toks[10])) - 2), '""', '"') ELSE trim(toks[10]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[10]) LIKE '"%"' AND length(trim(toks[10])) >= 2 THEN replace(substr(trim(toks[10]), 2, length(trim(toks[10])) - 2), '""', '"') ELSE trim(toks[10]) END) END AS state, CASE WHEN (CASE WHEN trim(toks[11]) LIKE '"%"' AND length(trim(toks[11])) >= 2 THEN replace(substr(trim(toks[11]), 2, length(trim(toks[11])) - 2), '""', '"') ELSE trim(toks[11]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[11]) LIKE '"%"' AND length(trim(toks[11])) >= 2 THEN replace(substr(trim(toks[11]), 2, length(trim(toks[11])) - 2), '""', '"') ELSE trim(toks[11]) END) END AS zip_code, CASE WHEN (CASE WHEN trim(toks[12]) LIKE '"%"' AND length(trim(toks[12])) >= 2 THEN replace(substr(trim(toks[12]), 2, length(trim(toks[12])) - 2), '""', '"') ELSE trim(toks[12]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[12]) LIKE '"%"' AND length(trim(toks[12])) >= 2 THEN replace(substr(trim(toks[12]), 2, length(trim(toks[12])) - 2), '""', '"') ELSE trim(toks[12]) END) END AS employer, CASE WHEN (CASE WHEN trim(toks[13]) LIKE '"%"' AND length(trim(toks[13])) >= 2 THEN replace(substr(trim(toks[13]), 2, length(trim(toks[13])) - 2), '""', '"') ELSE trim(toks[13]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[13]) LIKE '"%"' AND length(trim(toks[13])) >= 2 THEN replace(substr(trim(toks[13]), 2, length(trim(toks[13])) - 2), '""', '"') ELSE trim(toks[13]) END) END AS occupation, CASE WHEN (CASE WHEN trim(toks[14]) LIKE '"%"' AND length(trim(toks[14])) >= 2 THEN replace(substr(trim(toks[14]), 2, length(trim(toks[14])) - 2), '""', '"') ELSE trim(toks[14]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[14]) LIKE '"%"' AND length(trim(toks[14])) >= 2 THEN replace(substr(trim(toks[14]), 2, length(trim(toks[14])) - 2), '""', '"') ELSE trim(toks[14]) END) END AS transaction_dt, CASE WHEN (CASE WHEN trim(toks[15]) LIKE '"%"' AND length(trim(toks[15])) >= 2 THEN replace(substr(trim(toks[15]), 2, length(trim(toks[15])) - 2), '""', '"') ELSE trim(toks[15]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[15]) LIKE '"%"' AND length(trim(toks[15])) >= 2 THEN replace(substr(trim(toks[15]), 2, length(trim(toks[15])) - 2), '""', '"') ELSE trim(toks[15]) END) END AS transaction_amt, CASE WHEN (CASE WHEN trim(toks[16]) LIKE '"%"' AND length(trim(toks[16])) >= 2 THEN replace(substr(trim(toks[16]), 2, length(trim(toks[16])) - 2), '""', '"') ELSE trim(toks[16]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[16]) LIKE '"%"' AND length(trim(toks[16])) >= 2 THEN replace(substr(trim(toks[16]), 2, length(trim(toks[16])) - 2), '""', '"') ELSE trim(toks[16]) END) END AS other_id, CASE WHEN (CASE WHEN trim(toks[17]) LIKE '"%"' AND length(trim(toks[17])) >= 2 THEN replace(substr(trim(toks[17]), 2, length(trim(toks[17])) - 2), '""', '"') ELSE trim(toks[17]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[17]) LIKE '"%"' AND length(trim(toks[17])) >= 2 THEN replace(substr(trim(toks[17]), 2, length(trim(toks[17])) - 2), '""', '"') ELSE trim(toks[17]) END) END AS tran_id, CASE WHEN (CASE WHEN trim(toks[18]) LIKE '"%"' AND length(trim(toks[18])) >= 2 THEN replace(substr(trim(toks[18]), 2, length(trim(toks[18])) - 2), '""', '"') ELSE trim(toks[18]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[18]) LIKE '"%"' AND length(trim(toks[18])) >= 2 THEN replace(substr(trim(toks[18]), 2, length(trim(toks[18])) - 2), '""', '"') ELSE trim(toks[18]) END) END AS file_num, CASE WHEN (CASE WHEN trim(toks[19]) LIKE '"%"' AND length(trim(toks[19])) >= 2 THEN replace(substr(trim(toks[19]), 2, length(trim(toks[19])) - 2), '""', '"') ELSE trim(toks[19]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[19]) LIKE '"%"' AND length(trim(toks[19])) >= 2 THEN replace(substr(trim(toks[19]), 2, length(trim(toks[19])) - 2), '""', '"') ELSE trim(toks[19]) END) END AS memo_cd, CASE WHEN (CASE WHEN trim(toks[20]) LIKE '"%"' AND length(trim(toks[20])) >= 2 THEN replace(substr(trim(toks[20]), 2, length(trim(toks[20])) - 2), '""', '"') ELSE trim(toks[20]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[20]) LIKE '"%"' AND length(trim(toks[20])) >= 2 THEN replace(substr(trim(toks[20]), 2, length(trim(toks[20])) - 2), '""', '"') ELSE trim(toks[20]) END) END AS memo_text, CASE WHEN (CASE WHEN trim(toks[21]) LIKE '"%"' AND length(trim(toks[21])) >= 2 THEN replace(substr(trim(toks[21]), 2, length(trim(toks[21])) - 2), '""', '"') ELSE trim(toks[21]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[21]) LIKE '"%"' AND length(trim(toks[21])) >= 2 THEN replace(substr(trim(toks[21]), 2, length(trim(toks[21])) - 2), '""', '"') ELSE trim(toks[21]) END) END AS sub_id,
       TIMESTAMP '2027-01-01 00:00:00' AS ingest_timestamp, base AS source_file_name,
       CAST(line_no AS BIGINT) AS source_file_row_number,
       '20' || regexp_extract(base, '^indiv([0-9][0-9])', 1) AS source_file_year
FROM parsed, width WHERE quote_ok AND len(toks) = width.w
