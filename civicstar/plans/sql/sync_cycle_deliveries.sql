-- Each cycle's latest usable delivery.
WITH lines AS (
    SELECT *, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^|"][^|]*|)(?:\|(?:"(?:[^"]|"")*"|[^|"][^|]*|))*') AS quote_ok,
           regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS toks
    FROM landed_line WHERE regexp_matches(file_name, '^deliveries/[^/]+/indiv[0-9][0-9]_[^/]*\.txt$')
),
parsed AS (
    SELECT nullif(nullif(CASE WHEN trim(toks[1]) LIKE '"%"' AND length(trim(toks[1])) >= 2 THEN replace(substr(trim(toks[1]), 2, length(trim(toks[1])) - 2), '""', '"') ELSE trim(toks[1]) END, ''), 'NULL') AS cmte_id,
           nullif(nullif(CASE WHEN trim(toks[2]) LIKE '"%"' AND length(trim(toks[2])) >= 2 THEN replace(substr(trim(toks[2]), 2, length(trim(toks[2])) - 2), '""', '"') ELSE trim(toks[2]) END, ''), 'NULL') AS amndt_ind,
           nullif(nullif(CASE WHEN trim(toks[3]) LIKE '"%"' AND length(trim(toks[3])) >= 2 THEN replace(substr(trim(toks[3]), 2, length(trim(toks[3])) - 2), '""', '"') ELSE trim(toks[3]) END, ''), 'NULL') AS rpt_tp,
           nullif(nullif(CASE WHEN trim(toks[4]) LIKE '"%"' AND length(trim(toks[4])) >= 2 THEN replace(substr(trim(toks[4]), 2, length(trim(toks[4])) - 2), '""', '"') ELSE trim(toks[4]) END, ''), 'NULL') AS transaction_pgi,
           nullif(nullif(CASE WHEN trim(toks[5]) LIKE '"%"' AND length(trim(toks[5])) >= 2 THEN replace(substr(trim(toks[5]), 2, length(trim(toks[5])) - 2), '""', '"') ELSE trim(toks[5]) END, ''), 'NULL') AS image_num,
           nullif(nullif(CASE WHEN trim(toks[6]) LIKE '"%"' AND length(trim(toks[6])) >= 2 THEN replace(substr(trim(toks[6]), 2, length(trim(toks[6])) - 2), '""', '"') ELSE trim(toks[6]) END, ''), 'NULL') AS transaction_tp,
           nullif(nullif(CASE WHEN trim(toks[7]) LIKE '"%"' AND length(trim(toks[7])) >= 2 THEN replace(substr(trim(toks[7]), 2, length(trim(toks[7])) - 2), '""', '"') ELSE trim(toks[7]) END, ''), 'NULL') AS entity_tp,
           nullif(nullif(CASE WHEN trim(toks[8]) LIKE '"%"' AND length(trim(toks[8])) >= 2 THEN replace(substr(trim(toks[8]), 2, length(trim(toks[8])) - 2), '""', '"') ELSE trim(toks[8]) END, ''), 'NULL') AS name,
           nullif(nullif(CASE WHEN trim(toks[9]) LIKE '"%"' AND length(trim(toks[9])) >= 2 THEN replace(substr(trim(toks[9]), 2, length(trim(toks[9])) - 2), '""', '"') ELSE trim(toks[9]) END, ''), 'NULL') AS city,
           nullif(nullif(CASE WHEN trim(toks[10]) LIKE '"%"' AND length(trim(toks[10])) >= 2 THEN replace(substr(trim(toks[10]), 2, length(trim(toks[10])) - 2), '""', '"') ELSE trim(toks[10]) END, ''), 'NULL') AS state,
           nullif(nullif(CASE WHEN trim(toks[11]) LIKE '"%"' AND length(trim(toks[11])) >= 2 THEN replace(substr(trim(toks[11]), 2, length(trim(toks[11])) - 2), '""', '"') ELSE trim(toks[11]) END, ''), 'NULL') AS zip_code,
           nullif(nullif(CASE WHEN trim(toks[12]) LIKE '"%"' AND length(trim(toks[12])) >= 2 THEN replace(substr(trim(toks[12]), 2, length(trim(toks[12])) - 2), '""', '"') ELSE trim(toks[12]) END, ''), 'NULL') AS employer,
           nullif(nullif(CASE WHEN trim(toks[13]) LIKE '"%"' AND length(trim(toks[13])) >= 2 THEN replace(substr(trim(toks[13]), 2, length(trim(toks[13])) - 2), '""', '"') ELSE trim(toks[13]) END, ''), 'NULL') AS occupation,
           nullif(nullif(CASE WHEN trim(toks[14]) LIKE '"%"' AND length(trim(toks[14])) >= 2 THEN replace(substr(trim(toks[14]), 2, length(trim(toks[14])) - 2), '""', '"') ELSE trim(toks[14]) END, ''), 'NULL') AS transaction_dt,
           nullif(nullif(CASE WHEN trim(toks[15]) LIKE '"%"' AND length(trim(toks[15])) >= 2 THEN replace(substr(trim(toks[15]), 2, length(trim(toks[15])) - 2), '""', '"') ELSE trim(toks[15]) END, ''), 'NULL') AS transaction_amt,
           nullif(nullif(CASE WHEN trim(toks[16]) LIKE '"%"' AND length(trim(toks[16])) >= 2 THEN replace(substr(trim(toks[16]), 2, length(trim(toks[16])) - 2), '""', '"') ELSE trim(toks[16]) END, ''), 'NULL') AS other_id,
           nullif(nullif(CASE WHEN trim(toks[17]) LIKE '"%"' AND length(trim(toks[17])) >= 2 THEN replace(substr(trim(toks[17]), 2, length(trim(toks[17])) - 2), '""', '"') ELSE trim(toks[17]) END, ''), 'NULL') AS tran_id,
           nullif(nullif(CASE WHEN trim(toks[18]) LIKE '"%"' AND length(trim(toks[18])) >= 2 THEN replace(substr(trim(toks[18]), 2, length(trim(toks[18])) - 2), '""', '"') ELSE trim(toks[18]) END, ''), 'NULL') AS file_num,
           nullif(nullif(CASE WHEN trim(toks[19]) LIKE '"%"' AND length(trim(toks[19])) >= 2 THEN replace(substr(trim(toks[19]), 2, length(trim(toks[19])) - 2), '""', '"') ELSE trim(toks[19]) END, ''), 'NULL') AS memo_cd,
           nullif(nullif(CASE WHEN trim(toks[20]) LIKE '"%"' AND length(trim(toks[20])) >= 2 THEN replace(substr(trim(toks[20]), 2, length(trim(toks[20])) - 2), '""', '"') ELSE trim(toks[20]) END, ''), 'NULL') AS memo_text,
           nullif(nullif(CASE WHEN trim(toks[21]) LIKE '"%"' AND length(trim(toks[21])) >= 2 THEN replace(substr(trim(toks[21]), 2, length(trim(toks[21])) - 2), '""', '"') ELSE trim(toks[21]) END, ''), 'NULL') AS sub_id,
           file_name AS source_file_name, line_no AS source_file_row_number,
           '20' || regexp_extract(file_name, 'indiv([0-9][0-9])', 1) AS source_file_year,
           CAST(regexp_extract(file_name, 'deliveries/([^/]+)/', 1) AS DATE) AS delivery_date
    FROM lines WHERE line <> '' AND quote_ok AND len(toks) = 21
)
SELECT * FROM parsed p
WHERE delivery_date = (SELECT max(delivery_date) FROM parsed q WHERE q.source_file_year = p.source_file_year)
