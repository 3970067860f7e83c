-- Contributions by committee party and contributor state, with party subtotals.
WITH code_ids AS (
    SELECT list_name, code, name, explanation,
           CAST(row_number() OVER (PARTITION BY list_name ORDER BY code) AS BIGINT) AS id
    FROM code_list
),
dim_candidate AS (
    SELECT CAST(1 AS BIGINT) AS id, 'N/A' AS cand_id, 'Not Applicable' AS cand_name,
           CAST(1 AS BIGINT) AS party_id, CAST(1 AS BIGINT) AS office_id,
           CAST(1 AS BIGINT) AS office_state_id, CAST(1 AS BIGINT) AS candidate_status_id,
           CAST(1 AS BIGINT) AS incumbent_challenger_status_id, CAST(1 AS BIGINT) AS mailing_state_id,
           '' AS election_year, '' AS office_district, '' AS principal_campaign_committee,
           '' AS street_1, '' AS street_2, '' AS city, '' AS zip_code, '' AS source_file_year
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY c.cand_id NULLS LAST, c.source_file_year,
                c.source_file_name, c.source_file_row_number) + 1 AS BIGINT),
           c.cand_id, c.cand_name,
           coalesce(p.id, 1), coalesce(o.id, 1), coalesce(os.id, 1), coalesce(cs.id, 1),
           coalesce(ici.id, 1), coalesce(ms.id, 1),
           coalesce(c.cand_election_yr, ''), coalesce(c.cand_office_district, ''),
           coalesce(c.cand_pcc, ''), coalesce(c.cand_st1, ''), coalesce(c.cand_st2, ''),
           coalesce(c.cand_city, ''), coalesce(c.cand_zip, ''), coalesce(c.source_file_year, '')
    FROM candidate c
    LEFT JOIN code_ids p ON p.list_name = 'party' AND p.code = c.cand_pty_affiliation
    LEFT JOIN code_ids o ON o.list_name = 'office' AND o.code = c.cand_office
    LEFT JOIN code_ids os ON os.list_name = 'state' AND os.code = c.cand_office_st
    LEFT JOIN code_ids cs ON cs.list_name = 'candidate_status' AND cs.code = c.cand_status
    LEFT JOIN code_ids ici ON ici.list_name = 'incumbent_challenger_status' AND ici.code = c.cand_ici
    LEFT JOIN code_ids ms ON ms.list_name = 'state' AND ms.code = c.cand_st
),
dim_committee AS (
    SELECT CAST(1 AS BIGINT) AS id, 'N/A' AS cmte_id, 'Not Applicable' AS committee_name,
           '' AS treasurer_name, CAST(1 AS BIGINT) AS state_id,
           CAST(1 AS BIGINT) AS committee_designation_id, CAST(1 AS BIGINT) AS committee_type_id,
           CAST(1 AS BIGINT) AS party_id, CAST(1 AS BIGINT) AS entity_type_id,
           CAST(1 AS BIGINT) AS filing_frequency_id, CAST(1 AS BIGINT) AS interest_group_category_id,
           CAST(1 AS BIGINT) AS candidate_id, '' AS street_1, '' AS street_2, '' AS city,
           '' AS zip_code, '' AS connected_organization_name, '' AS source_file_year
    UNION ALL
    SELECT CAST(row_number() OVER (ORDER BY m.cmte_id NULLS LAST, m.source_file_year,
                m.source_file_name, m.source_file_row_number, coalesce(dc.id, 1)) + 1 AS BIGINT),
           m.cmte_id, coalesce(m.cmte_nm, 'Unspecified'), coalesce(m.tres_nm, ''),
           coalesce(st.id, 1), coalesce(ds.id, 1), coalesce(ct.id, 1), coalesce(pt.id, 1),
           coalesce(et.id, 1), coalesce(ff.id, 1), coalesce(ig.id, 1), coalesce(dc.id, 1),
           coalesce(m.cmte_st1, ''), coalesce(m.cmte_st2, ''), coalesce(m.cmte_city, ''),
           coalesce(m.cmte_zip, ''), coalesce(m.connected_org_nm, ''),
           coalesce(m.source_file_year, '')
    FROM committee m
    LEFT JOIN code_ids st ON st.list_name = 'state' AND st.code = m.cmte_st
    LEFT JOIN code_ids ds ON ds.list_name = 'committee_designation' AND ds.code = m.cmte_dsgn
    LEFT JOIN code_ids ct ON ct.list_name = 'committee_type' AND ct.code = m.cmte_tp
    LEFT JOIN code_ids pt ON pt.list_name = 'party' AND pt.code = m.cmte_pty_affiliation
    LEFT JOIN code_ids et ON et.list_name = 'entity_type' AND et.code = m.org_tp
    LEFT JOIN code_ids ff ON ff.list_name = 'committee_filing_frequency' AND ff.code = m.cmte_filing_freq
    LEFT JOIN code_ids ig ON ig.list_name = 'interest_group_category' AND ig.code = m.org_tp
    LEFT JOIN dim_candidate dc ON dc.cand_id = m.cand_id
        AND dc.source_file_year = coalesce(m.source_file_year, '')
),
fact_committee_contribution AS (
    SELECT CAST(row_number() OVER (ORDER BY s.sub_id NULLS LAST, s.source_file_year,
                s.source_file_name, s.source_file_row_number, coalesce(cm.id, 1), coalesce(cd.id, 1)) AS BIGINT) AS id,
           coalesce(s.sub_id, '') AS sub_id, coalesce(s.tran_id, '') AS transaction_id,
           coalesce(s.file_num, '') AS file_number, coalesce(s.image_num, '') AS image_number,
           coalesce(cm.id, 1) AS committee_id,
           coalesce(cd.id, 1) AS candidate_id,
           coalesce(st.id, 1) AS state_id, coalesce(am.id, 1) AS amendment_indicator_id,
           coalesce(rt.id, 1) AS report_type_id, coalesce(pg.id, 1) AS primary_general_indicator_id,
           coalesce(tt.id, 1) AS transaction_type_id, coalesce(et.id, 1) AS entity_type_id,
           CASE WHEN regexp_full_match(s.transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(s.transaction_dt, '%m%d%Y') AS DATE) END AS transaction_date,
           CASE WHEN regexp_full_match(trim(s.transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(s.transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(s.transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS transaction_amount,
           coalesce(s.name, '') AS contributor_name, coalesce(s.city, '') AS contributor_city,
           coalesce(s.zip_code, '') AS contributor_zip_code,
           coalesce(s.employer, '') AS contributor_employer,
           coalesce(s.occupation, '') AS contributor_occupation, coalesce(s.other_id, '') AS other_id,
           coalesce(s.memo_cd, '') AS memo_code, coalesce(s.memo_text, '') AS memo_text,
           coalesce(s.source_file_year, '') AS source_file_year
    FROM committee_contribution s
    LEFT JOIN dim_committee cm ON cm.cmte_id = s.cmte_id
        AND cm.source_file_year = coalesce(s.source_file_year, '')
    LEFT JOIN dim_candidate cd ON cd.cand_id = s.cand_id
        AND cd.source_file_year = coalesce(s.source_file_year, '')
    LEFT JOIN code_ids st ON st.list_name = 'state' AND st.code = s.state
    LEFT JOIN code_ids am ON am.list_name = 'amendment_code' AND am.code = s.amndt_ind
    LEFT JOIN code_ids rt ON rt.list_name = 'report_type' AND rt.code = s.rpt_tp
    LEFT JOIN code_ids pg ON pg.list_name = 'primary_general_indicator' AND pg.code = s.transaction_pgi
    LEFT JOIN code_ids tt ON tt.list_name = 'transaction_type' AND tt.code = s.transaction_tp
    LEFT JOIN code_ids et ON et.list_name = 'entity_type' AND et.code = s.entity_tp
),
contribution_view AS (
    SELECT f.sub_id, f.transaction_id, f.file_number, f.image_number, f.transaction_date,
           f.transaction_amount, f.committee_id AS receiving_committee_id,
           cm.cmte_id AS receiving_committee_registry_id, cm.committee_name AS receiving_committee_name,
           cm.treasurer_name AS receiving_committee_treasurer,
           cst.code AS receiving_committee_state_code, cst.name AS receiving_committee_state,
           cds.code AS receiving_committee_designation_code, cds.name AS receiving_committee_designation,
           cty.code AS receiving_committee_type_code, cty.name AS receiving_committee_type,
           cpt.code AS receiving_committee_party_code, cpt.name AS receiving_committee_party,
           cand.cand_id AS candidate_registry_id, cand.cand_name AS candidate_name,
           kp.code AS candidate_party_code, kp.name AS candidate_party, ko.name AS candidate_office,
           ks.code AS candidate_office_state_code, ks.name AS candidate_office_state,
           cand.office_district AS candidate_office_district,
           cand.election_year AS candidate_election_year,
           ki.name AS candidate_incumbent_challenger_status,
           f.contributor_name, f.contributor_city, fs.code AS contributor_state_code,
           fs.name AS contributor_state, f.contributor_zip_code, f.contributor_employer,
           f.contributor_occupation, am.code AS amendment_indicator_code,
           am.name AS amendment_indicator, rt.code AS report_type_code, rt.name AS report_type,
           pg.code AS primary_general_indicator_code, pg.name AS primary_general_indicator,
           tt.code AS transaction_type_code, tt.name AS transaction_type,
           et.code AS entity_type_code, et.name AS entity_type, f.other_id, f.memo_code, f.memo_text
    FROM fact_committee_contribution f
    JOIN dim_committee cm ON f.committee_id = cm.id
    JOIN code_ids cst ON cst.list_name = 'state' AND cst.id = cm.state_id
    JOIN code_ids cds ON cds.list_name = 'committee_designation' AND cds.id = cm.committee_designation_id
    JOIN code_ids cty ON cty.list_name = 'committee_type' AND cty.id = cm.committee_type_id
    JOIN code_ids cpt ON cpt.list_name = 'party' AND cpt.id = cm.party_id
    LEFT JOIN dim_candidate cand ON cm.candidate_id = cand.id
    LEFT JOIN code_ids kp ON kp.list_name = 'party' AND kp.id = cand.party_id
    LEFT JOIN code_ids ko ON ko.list_name = 'office' AND ko.id = cand.office_id
    LEFT JOIN code_ids ks ON ks.list_name = 'state' AND ks.id = cand.office_state_id
    LEFT JOIN code_ids ki ON ki.list_name = 'incumbent_challenger_status' AND ki.id = cand.incumbent_challenger_status_id
    JOIN code_ids fs ON fs.list_name = 'state' AND fs.id = f.state_id
    JOIN code_ids am ON am.list_name = 'amendment_code' AND am.id = f.amendment_indicator_id
    JOIN code_ids rt ON rt.list_name = 'report_type' AND rt.id = f.report_type_id
    JOIN code_ids pg ON pg.list_name = 'primary_general_indicator' AND pg.id = f.primary_general_indicator_id
    JOIN code_ids tt ON tt.list_name = 'transaction_type' AND tt.id = f.transaction_type_id
    JOIN code_ids et ON et.list_name = 'entity_type' AND et.id = f.entity_type_id
)
SELECT receiving_committee_party, contributor_state_code,
       CAST(grouping(contributor_state_code) AS INTEGER) AS totals_mask,
       CAST(sum(transaction_amount) AS DECIMAL(20,2)) AS total
FROM contribution_view
GROUP BY GROUPING SETS ((receiving_committee_party), (receiving_committee_party, contributor_state_code))
ORDER BY receiving_committee_party NULLS FIRST, grouping(contributor_state_code),
         contributor_state_code NULLS FIRST
