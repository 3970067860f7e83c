-- For each valid stored report and raw table: compatible, and missing columns.
WITH t AS (SELECT * FROM (VALUES ('candidate', ['cand_id', 'cand_name', 'cand_pty_affiliation', 'cand_election_yr', 'cand_office_st', 'cand_office', 'cand_office_district', 'cand_ici', 'cand_status', 'cand_pcc', 'cand_st1', 'cand_st2', 'cand_city', 'cand_st', 'cand_zip', 'ingest_timestamp', 'source_file_name', 'source_file_row_number', 'source_file_year']), ('committee', ['cmte_id', 'cmte_nm', 'tres_nm', 'cmte_st1', 'cmte_st2', 'cmte_city', 'cmte_st', 'cmte_zip', 'cmte_dsgn', 'cmte_tp', 'cmte_pty_affiliation', 'cmte_filing_freq', 'org_tp', 'connected_org_nm', 'cand_id', 'ingest_timestamp', 'source_file_name', 'source_file_row_number', 'source_file_year']), ('candidate_committee', ['cand_id', 'cand_election_yr', 'link_election_yr', 'cmte_id', 'cmte_tp', 'cmte_dsgn', 'linkage_id', 'ingest_timestamp', 'source_file_name', 'source_file_row_number', 'source_file_year']), ('committee_contribution', ['cmte_id', 'amndt_ind', 'rpt_tp', 'transaction_pgi', 'image_num', 'transaction_tp', 'entity_tp', 'name', 'city', 'state', 'zip_code', 'employer', 'occupation', 'transaction_dt', 'transaction_amt', 'other_id', 'cand_id', 'tran_id', 'file_num', 'memo_cd', 'memo_text', 'sub_id', 'ingest_timestamp', 'source_file_name', 'source_file_row_number', 'source_file_year']), ('individual_contribution', ['cmte_id', 'amndt_ind', 'rpt_tp', 'transaction_pgi', 'image_num', 'transaction_tp', 'entity_tp', 'name', 'city', 'state', 'zip_code', 'employer', 'occupation', 'transaction_dt', 'transaction_amt', 'other_id', 'tran_id', 'file_num', 'memo_cd', 'memo_text', 'sub_id', 'ingest_timestamp', 'source_file_name', 'source_file_row_number', 'source_file_year'])) v(table_name, table_columns)),
r AS (SELECT report_id, list_distinct(list_filter(coalesce(CAST(json_extract_string(spec, '$.rows[*].column') AS VARCHAR[]), []) || coalesce(CAST(json_extract_string(spec, '$.columns[*].column') AS VARCHAR[]), []) || coalesce(CAST(json_extract_string(spec, '$.cells[*].column') AS VARCHAR[]), []) || coalesce(CAST(json_extract_string(spec, '$.filters[*].column') AS VARCHAR[]), []), lambda x: x IS NOT NULL)) AS need
      FROM saved_report WHERE json_valid(spec)),
m AS (SELECT r.report_id, t.table_name,
             list_sort(list_filter(r.need, lambda x: NOT list_contains(t.table_columns, x))) AS missing
      FROM r CROSS JOIN t)
SELECT report_id, table_name, len(missing) = 0 AS compatible, missing FROM m
