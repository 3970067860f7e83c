-- Min, max, non-NULL and distinct counts of every receipts column.
SELECT 'cmte_id' AS column_name, 1 AS position, min(cmte_id) AS min_value, max(cmte_id) AS max_value, count(cmte_id) AS value_count, count(DISTINCT cmte_id) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'amndt_ind' AS column_name, 2 AS position, min(amndt_ind) AS min_value, max(amndt_ind) AS max_value, count(amndt_ind) AS value_count, count(DISTINCT amndt_ind) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'rpt_tp' AS column_name, 3 AS position, min(rpt_tp) AS min_value, max(rpt_tp) AS max_value, count(rpt_tp) AS value_count, count(DISTINCT rpt_tp) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'transaction_pgi' AS column_name, 4 AS position, min(transaction_pgi) AS min_value, max(transaction_pgi) AS max_value, count(transaction_pgi) AS value_count, count(DISTINCT transaction_pgi) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'image_num' AS column_name, 5 AS position, min(image_num) AS min_value, max(image_num) AS max_value, count(image_num) AS value_count, count(DISTINCT image_num) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'transaction_tp' AS column_name, 6 AS position, min(transaction_tp) AS min_value, max(transaction_tp) AS max_value, count(transaction_tp) AS value_count, count(DISTINCT transaction_tp) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'entity_tp' AS column_name, 7 AS position, min(entity_tp) AS min_value, max(entity_tp) AS max_value, count(entity_tp) AS value_count, count(DISTINCT entity_tp) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'name' AS column_name, 8 AS position, min(name) AS min_value, max(name) AS max_value, count(name) AS value_count, count(DISTINCT name) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'city' AS column_name, 9 AS position, min(city) AS min_value, max(city) AS max_value, count(city) AS value_count, count(DISTINCT city) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'state' AS column_name, 10 AS position, min(state) AS min_value, max(state) AS max_value, count(state) AS value_count, count(DISTINCT state) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'zip_code' AS column_name, 11 AS position, min(zip_code) AS min_value, max(zip_code) AS max_value, count(zip_code) AS value_count, count(DISTINCT zip_code) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'employer' AS column_name, 12 AS position, min(employer) AS min_value, max(employer) AS max_value, count(employer) AS value_count, count(DISTINCT employer) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'occupation' AS column_name, 13 AS position, min(occupation) AS min_value, max(occupation) AS max_value, count(occupation) AS value_count, count(DISTINCT occupation) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'transaction_dt' AS column_name, 14 AS position, min(transaction_dt) AS min_value, max(transaction_dt) AS max_value, count(transaction_dt) AS value_count, count(DISTINCT transaction_dt) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'transaction_amt' AS column_name, 15 AS position, min(transaction_amt) AS min_value, max(transaction_amt) AS max_value, count(transaction_amt) AS value_count, count(DISTINCT transaction_amt) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'other_id' AS column_name, 16 AS position, min(other_id) AS min_value, max(other_id) AS max_value, count(other_id) AS value_count, count(DISTINCT other_id) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'tran_id' AS column_name, 17 AS position, min(tran_id) AS min_value, max(tran_id) AS max_value, count(tran_id) AS value_count, count(DISTINCT tran_id) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'file_num' AS column_name, 18 AS position, min(file_num) AS min_value, max(file_num) AS max_value, count(file_num) AS value_count, count(DISTINCT file_num) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'memo_cd' AS column_name, 19 AS position, min(memo_cd) AS min_value, max(memo_cd) AS max_value, count(memo_cd) AS value_count, count(DISTINCT memo_cd) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'memo_text' AS column_name, 20 AS position, min(memo_text) AS min_value, max(memo_text) AS max_value, count(memo_text) AS value_count, count(DISTINCT memo_text) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'sub_id' AS column_name, 21 AS position, min(sub_id) AS min_value, max(sub_id) AS max_value, count(sub_id) AS value_count, count(DISTINCT sub_id) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'ingest_timestamp' AS column_name, 22 AS position, min(ingest_timestamp) AS min_value, max(ingest_timestamp) AS max_value, count(ingest_timestamp) AS value_count, count(DISTINCT ingest_timestamp) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'source_file_name' AS column_name, 23 AS position, min(source_file_name) AS min_value, max(source_file_name) AS max_value, count(source_file_name) AS value_count, count(DISTINCT source_file_name) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'source_file_row_number' AS column_name, 24 AS position, min(source_file_row_number) AS min_value, max(source_file_row_number) AS max_value, count(source_file_row_number) AS value_count, count(DISTINCT source_file_row_number) AS distinct_count FROM individual_contribution
UNION ALL SELECT 'source_file_year' AS column_name, 25 AS position, min(source_file_year) AS min_value, max(source_file_year) AS max_value, count(source_file_year) AS value_count, count(DISTINCT source_file_year) AS distinct_count FROM individual_contribution
ORDER BY position
