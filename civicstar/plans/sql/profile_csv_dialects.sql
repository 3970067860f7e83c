-- Per landed or uploaded file: delimiter, field count, header guess, lines.
WITH d AS (SELECT * FROM (VALUES (0, '|'), (1, ','), (2, chr(9)), (3, ';')) t(rank, delim)),
s AS (SELECT file_name, regexp_replace(line, '"[^"]*"', '', 'g') AS s FROM feed_line WHERE line <> ''),
c AS (SELECT s.file_name, d.rank, d.delim, length(s.s) - length(replace(s.s, d.delim, '')) + 1 AS fields
      FROM s CROSS JOIN d),
n AS (SELECT file_name, rank, delim, fields, count(*) AS n FROM c GROUP BY ALL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, rank ORDER BY n DESC, fields DESC) AS k FROM n) WHERE k = 1),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fields DESC, rank) AS k2
                      FROM b WHERE fields > 1) WHERE k2 = 1),
sh AS (SELECT file_name, count(*) FILTER (WHERE line <> '') AS lines,
              max(line) FILTER (WHERE line_no = 1) AS first, max(line) FILTER (WHERE line_no = 2) AS second,
              max(line_no) AS last FROM feed_line GROUP BY file_name)
SELECT sh.file_name, ch.delim AS delimiter, CAST(coalesce(ch.fields, 1) AS INTEGER) AS field_count,
       NOT coalesce(regexp_matches(sh.first, '[0-9]'), false)
         AND (sh.last = 1 OR coalesce(regexp_matches(sh.second, '[0-9]'), false)) AS has_header,
       CAST(sh.lines AS BIGINT) AS lines
FROM sh LEFT JOIN ch USING (file_name)
