-- Outcome of loading every feed for every cycle 2000-2026.
WITH f AS (SELECT * FROM (VALUES ('candidate'), ('committee'), ('candidate_committee'), ('committee_contribution'), ('individual_contribution')) t(feed)),
c AS (SELECT CAST(y AS VARCHAR) AS cycle FROM range(2000, 2027, 2) t(y)),
n AS (SELECT 'candidate' AS feed, source_file_year AS cycle, count(DISTINCT (source_file_name, source_file_row_number)) AS n FROM candidate GROUP BY 2
  UNION ALL SELECT 'committee' AS feed, source_file_year AS cycle, count(DISTINCT (source_file_name, source_file_row_number)) AS n FROM committee GROUP BY 2
  UNION ALL SELECT 'candidate_committee' AS feed, source_file_year AS cycle, count(DISTINCT (source_file_name, source_file_row_number)) AS n FROM candidate_committee GROUP BY 2
  UNION ALL SELECT 'committee_contribution' AS feed, source_file_year AS cycle, count(DISTINCT (source_file_name, source_file_row_number)) AS n FROM committee_contribution GROUP BY 2
  UNION ALL SELECT 'individual_contribution' AS feed, source_file_year AS cycle, count(DISTINCT (source_file_name, source_file_row_number)) AS n FROM individual_contribution GROUP BY 2)
SELECT f.feed, c.cycle, CAST(coalesce(n.n, 0) AS BIGINT) AS rows_loaded,
       CASE WHEN n.n IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM f CROSS JOIN c LEFT JOIN n ON n.feed = f.feed AND n.cycle = c.cycle
