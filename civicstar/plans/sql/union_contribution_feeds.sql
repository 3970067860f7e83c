-- Individual and committee contributions stacked by column name.
SELECT 'individual' AS feed, cmte_id, amndt_ind, rpt_tp, transaction_pgi, image_num, transaction_tp,
       entity_tp, name, city, state, zip_code, employer, occupation, transaction_dt, transaction_amt,
       other_id, CAST(NULL AS VARCHAR) AS cand_id, tran_id, file_num, memo_cd, memo_text, sub_id,
       ingest_timestamp, source_file_name, source_file_row_number, source_file_year
FROM individual_contribution
UNION ALL
SELECT 'committee', cmte_id, amndt_ind, rpt_tp, transaction_pgi, image_num, transaction_tp,
       entity_tp, name, city, state, zip_code, employer, occupation, transaction_dt, transaction_amt,
       other_id, cand_id, tran_id, file_num, memo_cd, memo_text, sub_id,
       ingest_timestamp, source_file_name, source_file_row_number, source_file_year
FROM committee_contribution
