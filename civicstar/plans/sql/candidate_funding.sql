-- What individuals and committees gave per candidate and cycle.
WITH every AS (
    SELECT DISTINCT cand_id, source_file_year
    FROM (SELECT cand_id, source_file_year FROM candidate
          UNION ALL SELECT cand_id, source_file_year FROM candidate_committee
          UNION ALL SELECT cand_id, source_file_year FROM committee_contribution)
    WHERE cand_id IS NOT NULL
),
own AS (
    SELECT DISTINCT cand_id, source_file_year, cmte_id FROM candidate_committee
    WHERE cmte_dsgn IN ('P', 'A') AND cmte_id IS NOT NULL
),
given AS (
    SELECT o.cand_id, o.source_file_year, count(DISTINCT o.cmte_id) AS committees, count(i.source_file_name) AS n,
           sum(CASE WHEN i.source_file_name IS NOT NULL THEN CASE WHEN regexp_full_match(trim(i.transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(i.transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(i.transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END END) AS total
    FROM own o LEFT JOIN individual_contribution i ON i.cmte_id = o.cmte_id AND i.source_file_year = o.source_file_year
    GROUP BY o.cand_id, o.source_file_year
),
spent AS (
    SELECT cand_id, source_file_year,
           sum(amount) FILTER (WHERE coalesce(transaction_tp, '') NOT IN ('24A', '24N', '24E', '24F')) AS other,
           sum(amount) FILTER (WHERE transaction_tp IN ('24E', '24F')) AS supporting,
           sum(amount) FILTER (WHERE transaction_tp IN ('24A', '24N')) AS opposing
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM committee_contribution)
    GROUP BY cand_id, source_file_year
),
names AS (
    SELECT DISTINCT ON (cand_id, source_file_year) cand_id, source_file_year, cand_name
    FROM candidate ORDER BY source_file_name DESC, source_file_row_number DESC
)
SELECT e.cand_id, e.source_file_year, n.cand_name, coalesce(g.committees, 0) AS committees,
       coalesce(g.n, 0) AS individual_receipts, CAST(coalesce(g.total, 0) AS DECIMAL(20,2)) AS individual_total,
       CAST(coalesce(s.other, 0) AS DECIMAL(20,2)) AS committee_total,
       CAST(coalesce(s.supporting, 0) AS DECIMAL(20,2)) AS supporting_total,
       CAST(coalesce(s.opposing, 0) AS DECIMAL(20,2)) AS opposing_total
FROM every e LEFT JOIN names n USING (cand_id, source_file_year)
LEFT JOIN given g USING (cand_id, source_file_year) LEFT JOIN spent s USING (cand_id, source_file_year)
