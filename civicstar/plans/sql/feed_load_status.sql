-- Per-cycle outcome of loading the landed individual files.
WITH width AS (SELECT len(string_split(line, ',')) AS w FROM feed_line
                 WHERE file_name = 'landing/indiv_header_file.csv'),
lines AS (SELECT file_name, regexp_extract(file_name, '[^/]+$') AS base, line_no, line FROM feed_line
          WHERE regexp_matches(regexp_extract(file_name, '[^/]+$'), '^indiv[0-9][0-9].*\.txt$')),
parsed AS (SELECT *, regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^|"][^|]*|)(?:\|(?:"(?:[^"]|"")*"|[^|"][^|]*|))*') AS quote_ok,
                  regexp_extract_all('|' || line, '\|("(?:[^"]|"")*"|[^|]*)', 1) AS toks,
                  len(string_split(line, '|')) AS naive
           FROM lines),
s AS (SELECT '20' || regexp_extract(base, '^indiv([0-9][0-9])', 1) AS cycle,
             count(DISTINCT base) AS files,
             count(*) FILTER (WHERE line <> '' AND quote_ok AND len(toks) = (SELECT w FROM width)) AS rows_loaded,
             count(*) FILTER (WHERE line <> '' AND NOT (quote_ok AND len(toks) = (SELECT w FROM width))) AS lines_skipped,
             count(*) FILTER (WHERE line = '') AS empty_lines
      FROM parsed GROUP BY 1),
c AS (SELECT CAST(y AS VARCHAR) AS cycle FROM range(2000, 2027, 2) t(y))
SELECT cycle, CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(rows_loaded, 0) AS BIGINT) AS rows_loaded,
       CAST(coalesce(lines_skipped, 0) AS BIGINT) AS lines_skipped, CAST(coalesce(empty_lines, 0) AS BIGINT) AS empty_lines,
       CASE WHEN files IS NULL THEN 'missing' ELSE 'ok' END AS status,
       CASE WHEN files IS NULL THEN 'no file for this cycle' END AS error
FROM c FULL JOIN s USING (cycle)
