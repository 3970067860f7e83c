-- Committee contributions as read back from headed comma-delimited text.
SELECT nullif(cmte_id, '') AS cmte_id,
       nullif(amndt_ind, '') AS amndt_ind,
       nullif(rpt_tp, '') AS rpt_tp,
       nullif(transaction_pgi, '') AS transaction_pgi,
       nullif(image_num, '') AS image_num,
       nullif(transaction_tp, '') AS transaction_tp,
       nullif(entity_tp, '') AS entity_tp,
       nullif(name, '') AS name,
       nullif(city, '') AS city,
       nullif(state, '') AS state,
       nullif(zip_code, '') AS zip_code,
       nullif(employer, '') AS employer,
       nullif(occupation, '') AS occupation,
       nullif(transaction_dt, '') AS transaction_dt,
       nullif(transaction_amt, '') AS transaction_amt,
       nullif(other_id, '') AS other_id,
       nullif(cand_id, '') AS cand_id,
       nullif(tran_id, '') AS tran_id,
       nullif(file_num, '') AS file_num,
       nullif(memo_cd, '') AS memo_cd,
       nullif(memo_text, '') AS memo_text,
       nullif(sub_id, '') AS sub_id,
       strftime(ingest_timestamp, '%Y-%m-%d %H:%M:%S') AS ingest_timestamp,
       nullif(source_file_name, '') AS source_file_name,
       CAST(source_file_row_number AS VARCHAR) AS source_file_row_number,
       nullif(source_file_year, '') AS source_file_year
FROM committee_contribution
