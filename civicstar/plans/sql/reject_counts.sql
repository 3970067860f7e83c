-- Rejected lines per landed individual file and reason.
SELECT source_file_name, reason, count(*) AS lines FROM (
WITH width AS (SELECT len(string_split(line, ',')) AS w FROM feed_line
                 WHERE file_name = 'landing/indiv_header_file.csv'),
lines AS (SELECT file_name, regexp_extract(file_name, '[^/]+$') AS base, line_no, line FROM feed_line
          WHERE regexp_matches(regexp_extract(file_name, '[^/]+$'), '^indiv[0-9][0-9].*\.txt$')),
parsed AS (SELECT *, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^|"][^|]*|)(?:\|(?:"(?:[^"]|"")*"|[^|"][^|]*|))*') AS quote_ok,
                  regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS toks,
                  len(string_split(line, '|')) AS naive
           FROM lines WHERE line <> ''),
r AS (SELECT base, line_no, line, quote_ok, CASE WHEN quote_ok THEN len(toks) ELSE naive END AS n,
             CASE WHEN (CASE WHEN trim(toks[14]) LIKE '"%"' AND length(trim(toks[14])) >= 2 THEN replace(substr(trim(toks[14]), 2, length(trim(toks[14])) - 2), '""', '"') ELSE trim(toks[14]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[14]) LIKE '"%"' AND length(trim(toks[14])) >= 2 THEN replace(substr(trim(toks[14]), 2, length(trim(toks[14])) - 2), '""', '"') ELSE trim(toks[14]) END) END AS dt, CASE WHEN (CASE WHEN trim(toks[15]) LIKE '"%"' AND length(trim(toks[15])) >= 2 THEN replace(substr(trim(toks[15]), 2, length(trim(toks[15])) - 2), '""', '"') ELSE trim(toks[15]) END) IN ('', 'NULL') THEN NULL ELSE (CASE WHEN trim(toks[15]) LIKE '"%"' AND length(trim(toks[15])) >= 2 THEN replace(substr(trim(toks[15]), 2, length(trim(toks[15])) - 2), '""', '"') ELSE trim(toks[15]) END) END AS amt FROM parsed)
SELECT base AS source_file_name, CAST(line_no AS BIGINT) AS source_file_row_number, 'quote' AS reason, line
FROM r WHERE NOT quote_ok
UNION ALL SELECT base, line_no, 'width', line FROM r, width WHERE n <> width.w
UNION ALL SELECT base, line_no, 'date', line FROM r, width WHERE quote_ok AND n = width.w AND dt IS NOT NULL
  AND NOT (regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%m%d%Y') IS NOT NULL)
UNION ALL SELECT base, line_no, 'amount', line FROM r, width WHERE quote_ok AND n = width.w AND amt IS NOT NULL
  AND NOT (regexp_full_match(trim(amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
           AND coalesce(abs(round(TRY_CAST(trim(amt) AS DECIMAL(38,10)), 2)) < 100000000, false))
) rejects GROUP BY source_file_name, reason
