-- Rows of the uploaded headed files, whatever their delimiter.
WITH f AS (SELECT file_name, CASE WHEN contains(line, ',') THEN ',' WHEN contains(line, chr(9)) THEN chr(9)
                                  WHEN contains(line, ';') THEN ';' WHEN contains(line, '|') THEN '|' END AS d
           FROM feed_line WHERE file_name LIKE 'uploads/%' AND line_no = 1),
l AS (SELECT x.file_name, x.line_no, x.line, f.d FROM feed_line x JOIN f USING (file_name)
      WHERE x.line_no > 1 AND x.line <> ''),
t AS (SELECT file_name, line_no,
             regexp_extract_all(d || line, '[' || d || ']("(?:[^"]|"")*"|[^' || d || ']*)', 1) AS raw FROM l),
c AS (SELECT file_name, line_no, list_transform(raw, lambda v: CASE WHEN v = '' THEN NULL
          WHEN v LIKE '"%"' AND length(v) >= 2 THEN replace(substr(v, 2, length(v) - 2), '""', '"') ELSE v END) AS v FROM t)
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, v[1] AS committee, v[2] AS state, v[3] AS amount,
       v[4] AS receipt_date, v[5] AS note FROM c
