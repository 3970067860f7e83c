-- Codes that their code lists lack.
WITH used AS (
    SELECT 'candidate' AS table_name, 'cand_pty_affiliation' AS column_name, 'party' AS list_name, cand_pty_affiliation AS code, source_file_year FROM candidate
    UNION ALL SELECT 'candidate' AS table_name, 'cand_office' AS column_name, 'office' AS list_name, cand_office AS code, source_file_year FROM candidate
    UNION ALL SELECT 'candidate' AS table_name, 'cand_office_st' AS column_name, 'state' AS list_name, cand_office_st AS code, source_file_year FROM candidate
    UNION ALL SELECT 'candidate' AS table_name, 'cand_st' AS column_name, 'state' AS list_name, cand_st AS code, source_file_year FROM candidate
    UNION ALL SELECT 'candidate' AS table_name, 'cand_status' AS column_name, 'candidate_status' AS list_name, cand_status AS code, source_file_year FROM candidate
    UNION ALL SELECT 'candidate' AS table_name, 'cand_ici' AS column_name, 'incumbent_challenger_status' AS list_name, cand_ici AS code, source_file_year FROM candidate
    UNION ALL SELECT 'committee' AS table_name, 'cmte_st' AS column_name, 'state' AS list_name, cmte_st AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'cmte_dsgn' AS column_name, 'committee_designation' AS list_name, cmte_dsgn AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'cmte_tp' AS column_name, 'committee_type' AS list_name, cmte_tp AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'cmte_pty_affiliation' AS column_name, 'party' AS list_name, cmte_pty_affiliation AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'cmte_filing_freq' AS column_name, 'committee_filing_frequency' AS list_name, cmte_filing_freq AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'org_tp' AS column_name, 'entity_type' AS list_name, org_tp AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee' AS table_name, 'org_tp' AS column_name, 'interest_group_category' AS list_name, org_tp AS code, source_file_year FROM committee
    UNION ALL SELECT 'committee_contribution' AS table_name, 'state' AS column_name, 'state' AS list_name, state AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'committee_contribution' AS table_name, 'amndt_ind' AS column_name, 'amendment_code' AS list_name, amndt_ind AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'committee_contribution' AS table_name, 'rpt_tp' AS column_name, 'report_type' AS list_name, rpt_tp AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'committee_contribution' AS table_name, 'transaction_pgi' AS column_name, 'primary_general_indicator' AS list_name, transaction_pgi AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'committee_contribution' AS table_name, 'transaction_tp' AS column_name, 'transaction_type' AS list_name, transaction_tp AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'committee_contribution' AS table_name, 'entity_tp' AS column_name, 'entity_type' AS list_name, entity_tp AS code, source_file_year FROM committee_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'state' AS column_name, 'state' AS list_name, state AS code, source_file_year FROM individual_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'amndt_ind' AS column_name, 'amendment_code' AS list_name, amndt_ind AS code, source_file_year FROM individual_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'rpt_tp' AS column_name, 'report_type' AS list_name, rpt_tp AS code, source_file_year FROM individual_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'transaction_pgi' AS column_name, 'primary_general_indicator' AS list_name, transaction_pgi AS code, source_file_year FROM individual_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'transaction_tp' AS column_name, 'transaction_type' AS list_name, transaction_tp AS code, source_file_year FROM individual_contribution
    UNION ALL SELECT 'individual_contribution' AS table_name, 'entity_tp' AS column_name, 'entity_type' AS list_name, entity_tp AS code, source_file_year FROM individual_contribution
)
SELECT table_name, column_name, list_name, code, count(*) AS row_count, min(source_file_year) AS first_cycle,
       max(source_file_year) AS last_cycle,
       (SELECT min(l.code) FROM code_list l WHERE l.list_name = used.list_name AND upper(trim(l.code)) = upper(trim(used.code)))
           AS likely_code
FROM used
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_list l WHERE l.list_name = used.list_name AND l.code = used.code)
GROUP BY table_name, column_name, list_name, code
