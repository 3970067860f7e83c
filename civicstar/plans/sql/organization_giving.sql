-- What employees and committees of each organization gave per cycle.
WITH employees AS (
    SELECT regexp_replace(trim(regexp_replace(upper(employer), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' (INC|LLC|LLP|CORP|CO|LTD)$', '') AS organization, source_file_year,
           CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount
    FROM individual_contribution
),
own AS (
    SELECT DISTINCT regexp_replace(trim(regexp_replace(upper(connected_org_nm), '[^\p{L}\p{Nd}]+', ' ', 'g')), ' (INC|LLC|LLP|CORP|CO|LTD)$', '') AS organization, source_file_year, cmte_id
    FROM committee
),
every AS (
    SELECT organization, source_file_year FROM employees UNION SELECT organization, source_file_year FROM own
),
named AS (
    SELECT * FROM every
    WHERE organization NOT IN ('', 'NONE', 'N A', 'RETIRED', 'SELF EMPLOYED', 'NOT EMPLOYED')
      AND NOT starts_with(organization, 'INFORMATION REQUESTED')
),
given AS (
    SELECT organization, source_file_year, count(*) AS n, sum(amount) AS total FROM employees GROUP BY ALL
),
spent AS (
    SELECT o.organization, o.source_file_year, sum(CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END) AS total
    FROM own o JOIN committee_contribution c USING (cmte_id, source_file_year) GROUP BY ALL
),
sponsors AS (
    SELECT organization, source_file_year, count(DISTINCT cmte_id) AS n FROM own GROUP BY ALL
)
SELECT e.organization, e.source_file_year, coalesce(g.n, 0) AS employee_receipts,
       CAST(coalesce(g.total, 0) AS DECIMAL(20,2)) AS employee_total, coalesce(s.n, 0) AS committees,
       CAST(coalesce(t.total, 0) AS DECIMAL(20,2)) AS committee_total
FROM named e LEFT JOIN given g USING (organization, source_file_year)
LEFT JOIN sponsors s USING (organization, source_file_year) LEFT JOIN spent t USING (organization, source_file_year)
