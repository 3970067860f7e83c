-- Every receipt with its place among the filings that report it.
WITH feed AS (
    SELECT DISTINCT ON (source_table, source_file_name, source_file_row_number) *
    FROM (SELECT 'individual_contribution' AS source_table, source_file_name, source_file_row_number, source_file_year, cmte_id, rpt_tp, tran_id, file_num, amndt_ind, transaction_amt FROM individual_contribution
          UNION ALL SELECT 'refiled_contribution', source_file_name, source_file_row_number, source_file_year, cmte_id, rpt_tp, tran_id, file_num, amndt_ind, transaction_amt FROM refiled_contribution)
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount,
           CASE WHEN regexp_full_match(file_num, '[0-9]+') THEN CAST(file_num AS HUGEINT) END AS number,
           CASE WHEN coalesce(tran_id, '') = ''
                THEN concat_ws('|', source_table, source_file_name, source_file_row_number) END AS alone
    FROM feed
),
chains AS (
    SELECT source_table, source_file_name, source_file_row_number, source_file_year, cmte_id, rpt_tp, tran_id,
           file_num, amndt_ind, row_number() OVER filed AS position, count(*) OVER chain AS versions,
           row_number() OVER filed = count(*) OVER chain AS kept, amount,
           CAST(amount - lag(amount) OVER filed AS DECIMAL(12,2)) AS change
    FROM numbered
    WINDOW chain AS (PARTITION BY cmte_id, source_file_year, rpt_tp, tran_id, alone),
           filed AS (PARTITION BY cmte_id, source_file_year, rpt_tp, tran_id, alone
                     ORDER BY number NULLS FIRST, source_table, source_file_name, source_file_row_number)
)
SELECT * FROM chains
