-- Per model: declared data tests run, tests that found violations, and violations.
SELECT model, count(*) AS tests, count(*) FILTER (WHERE failures > 0) AS failed,
       CAST(sum(failures) AS BIGINT) AS violations FROM (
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
fact_individual_contribution AS (
    SELECT CAST(row_number() OVER (ORDER BY s.sub_id NULLS LAST, s.source_file_year,
                s.source_file_name, s.source_file_row_number, coalesce(cm.id, 1)) AS BIGINT) AS id,
           coalesce(s.sub_id, '') AS sub_id, coalesce(s.tran_id, '') AS transaction_id,
           coalesce(s.file_num, '') AS file_number, coalesce(s.image_num, '') AS image_number,
           coalesce(cm.id, 1) AS committee_id,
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
    FROM individual_contribution s
    LEFT JOIN dim_committee cm ON cm.cmte_id = s.cmte_id
        AND cm.source_file_year = coalesce(s.source_file_year, '')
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
),
candidate_view AS (SELECT d.id, d.cand_id, d.cand_name, p.code AS party_code, p.name AS party,
       o.name AS office, os.code AS office_state_code, os.name AS office_state,
       cs.name AS candidate_status, ici.name AS incumbent_challenger_status, d.election_year,
       d.office_district, d.principal_campaign_committee, d.street_1, d.street_2, d.city,
       ms.code AS mailing_state_code, ms.name AS mailing_state, d.zip_code
FROM dim_candidate d
JOIN code_ids p ON p.list_name = 'party' AND p.id = d.party_id
JOIN code_ids o ON o.list_name = 'office' AND o.id = d.office_id
JOIN code_ids os ON os.list_name = 'state' AND os.id = d.office_state_id
JOIN code_ids cs ON cs.list_name = 'candidate_status' AND cs.id = d.candidate_status_id
JOIN code_ids ici ON ici.list_name = 'incumbent_challenger_status' AND ici.id = d.incumbent_challenger_status_id
JOIN code_ids ms ON ms.list_name = 'state' AND ms.id = d.mailing_state_id),
committee_view AS (SELECT d.id, d.cmte_id, d.committee_name, d.treasurer_name, st.code AS state_code,
       st.name AS state, ds.code AS committee_designation_code, ds.name AS committee_designation,
       ct.code AS committee_type_code, ct.name AS committee_type,
       ct.explanation AS committee_type_explanation, pt.code AS party_code, pt.name AS party,
       et.code AS entity_type_code, et.name AS entity_type, ff.code AS filing_frequency_code,
       ff.name AS filing_frequency, ig.code AS interest_group_category_code,
       ig.name AS interest_group_category, c.cand_id, c.cand_name AS candidate_name, d.street_1,
       d.street_2, d.city, d.zip_code, d.connected_organization_name
FROM dim_committee d
JOIN code_ids st ON st.list_name = 'state' AND st.id = d.state_id
JOIN code_ids ds ON ds.list_name = 'committee_designation' AND ds.id = d.committee_designation_id
JOIN code_ids ct ON ct.list_name = 'committee_type' AND ct.id = d.committee_type_id
JOIN code_ids pt ON pt.list_name = 'party' AND pt.id = d.party_id
JOIN code_ids et ON et.list_name = 'entity_type' AND et.id = d.entity_type_id
JOIN code_ids ff ON ff.list_name = 'committee_filing_frequency' AND ff.id = d.filing_frequency_id
JOIN code_ids ig ON ig.list_name = 'interest_group_category' AND ig.id = d.interest_group_category_id
LEFT JOIN dim_candidate c ON d.candidate_id = c.id)
SELECT model, test, columns, CAST(failures AS BIGINT) AS failures FROM (
SELECT 'dim_' || list_name AS model, 'not_null' AS test, 'id' AS columns, count(*) FILTER (WHERE id IS NULL) AS failures FROM code_ids GROUP BY list_name
UNION ALL SELECT 'dim_' || list_name, 'unique', 'id', count(*) FILTER (WHERE n > 1) FROM (SELECT list_name, id, count(*) AS n FROM code_ids GROUP BY list_name, id) GROUP BY list_name
UNION ALL SELECT 'dim_' || list_name, 'unique', 'code', count(*) FILTER (WHERE n > 1) FROM (SELECT list_name, code, count(*) AS n FROM code_ids GROUP BY list_name, code) GROUP BY list_name
UNION ALL SELECT 'dim_candidate', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'party_id', count(*) FILTER (WHERE party_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'office_id', count(*) FILTER (WHERE office_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'office_state_id', count(*) FILTER (WHERE office_state_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'candidate_status_id', count(*) FILTER (WHERE candidate_status_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'incumbent_challenger_status_id', count(*) FILTER (WHERE incumbent_challenger_status_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'not_null', 'mailing_state_id', count(*) FILTER (WHERE mailing_state_id IS NULL) FROM dim_candidate
UNION ALL SELECT 'dim_candidate', 'unique', 'id', count(*) FROM (SELECT id FROM dim_candidate WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'dim_candidate', 'relationships', 'party_id', count(*) FROM dim_candidate m WHERE m.party_id IS NOT NULL AND m.party_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'party')
UNION ALL SELECT 'dim_candidate', 'relationships', 'office_id', count(*) FROM dim_candidate m WHERE m.office_id IS NOT NULL AND m.office_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'office')
UNION ALL SELECT 'dim_candidate', 'relationships', 'office_state_id', count(*) FROM dim_candidate m WHERE m.office_state_id IS NOT NULL AND m.office_state_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'state')
UNION ALL SELECT 'dim_candidate', 'relationships', 'candidate_status_id', count(*) FROM dim_candidate m WHERE m.candidate_status_id IS NOT NULL AND m.candidate_status_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'candidate_status')
UNION ALL SELECT 'dim_candidate', 'relationships', 'incumbent_challenger_status_id', count(*) FROM dim_candidate m WHERE m.incumbent_challenger_status_id IS NOT NULL AND m.incumbent_challenger_status_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'incumbent_challenger_status')
UNION ALL SELECT 'dim_candidate', 'relationships', 'mailing_state_id', count(*) FROM dim_candidate m WHERE m.mailing_state_id IS NOT NULL AND m.mailing_state_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'state')
UNION ALL SELECT 'dim_committee', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'state_id', count(*) FILTER (WHERE state_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'committee_designation_id', count(*) FILTER (WHERE committee_designation_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'committee_type_id', count(*) FILTER (WHERE committee_type_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'party_id', count(*) FILTER (WHERE party_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'entity_type_id', count(*) FILTER (WHERE entity_type_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'filing_frequency_id', count(*) FILTER (WHERE filing_frequency_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'interest_group_category_id', count(*) FILTER (WHERE interest_group_category_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'not_null', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL) FROM dim_committee
UNION ALL SELECT 'dim_committee', 'unique', 'id', count(*) FROM (SELECT id FROM dim_committee WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'dim_committee', 'relationships', 'state_id', count(*) FROM dim_committee m WHERE m.state_id IS NOT NULL AND m.state_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'state')
UNION ALL SELECT 'dim_committee', 'relationships', 'committee_designation_id', count(*) FROM dim_committee m WHERE m.committee_designation_id IS NOT NULL AND m.committee_designation_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'committee_designation')
UNION ALL SELECT 'dim_committee', 'relationships', 'committee_type_id', count(*) FROM dim_committee m WHERE m.committee_type_id IS NOT NULL AND m.committee_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'committee_type')
UNION ALL SELECT 'dim_committee', 'relationships', 'party_id', count(*) FROM dim_committee m WHERE m.party_id IS NOT NULL AND m.party_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'party')
UNION ALL SELECT 'dim_committee', 'relationships', 'entity_type_id', count(*) FROM dim_committee m WHERE m.entity_type_id IS NOT NULL AND m.entity_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'entity_type')
UNION ALL SELECT 'dim_committee', 'relationships', 'filing_frequency_id', count(*) FROM dim_committee m WHERE m.filing_frequency_id IS NOT NULL AND m.filing_frequency_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'committee_filing_frequency')
UNION ALL SELECT 'dim_committee', 'relationships', 'interest_group_category_id', count(*) FROM dim_committee m WHERE m.interest_group_category_id IS NOT NULL AND m.interest_group_category_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'interest_group_category')
UNION ALL SELECT 'dim_committee', 'relationships', 'candidate_id', count(*) FROM dim_committee m WHERE m.candidate_id IS NOT NULL AND m.candidate_id NOT IN (SELECT id FROM dim_candidate)
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'committee_id', count(*) FILTER (WHERE committee_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'candidate_id', count(*) FILTER (WHERE candidate_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'state_id', count(*) FILTER (WHERE state_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'amendment_indicator_id', count(*) FILTER (WHERE amendment_indicator_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'report_type_id', count(*) FILTER (WHERE report_type_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'primary_general_indicator_id', count(*) FILTER (WHERE primary_general_indicator_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'transaction_type_id', count(*) FILTER (WHERE transaction_type_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'not_null', 'entity_type_id', count(*) FILTER (WHERE entity_type_id IS NULL) FROM fact_committee_contribution
UNION ALL SELECT 'fact_committee_contribution', 'unique', 'id', count(*) FROM (SELECT id FROM fact_committee_contribution WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'committee_id', count(*) FROM fact_committee_contribution m WHERE m.committee_id IS NOT NULL AND m.committee_id NOT IN (SELECT id FROM dim_committee)
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'candidate_id', count(*) FROM fact_committee_contribution m WHERE m.candidate_id IS NOT NULL AND m.candidate_id NOT IN (SELECT id FROM dim_candidate)
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'state_id', count(*) FROM fact_committee_contribution m WHERE m.state_id IS NOT NULL AND m.state_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'state')
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'amendment_indicator_id', count(*) FROM fact_committee_contribution m WHERE m.amendment_indicator_id IS NOT NULL AND m.amendment_indicator_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'amendment_code')
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'report_type_id', count(*) FROM fact_committee_contribution m WHERE m.report_type_id IS NOT NULL AND m.report_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'report_type')
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'primary_general_indicator_id', count(*) FROM fact_committee_contribution m WHERE m.primary_general_indicator_id IS NOT NULL AND m.primary_general_indicator_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'primary_general_indicator')
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'transaction_type_id', count(*) FROM fact_committee_contribution m WHERE m.transaction_type_id IS NOT NULL AND m.transaction_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'transaction_type')
UNION ALL SELECT 'fact_committee_contribution', 'relationships', 'entity_type_id', count(*) FROM fact_committee_contribution m WHERE m.entity_type_id IS NOT NULL AND m.entity_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'entity_type')
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'committee_id', count(*) FILTER (WHERE committee_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'state_id', count(*) FILTER (WHERE state_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'amendment_indicator_id', count(*) FILTER (WHERE amendment_indicator_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'report_type_id', count(*) FILTER (WHERE report_type_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'primary_general_indicator_id', count(*) FILTER (WHERE primary_general_indicator_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'transaction_type_id', count(*) FILTER (WHERE transaction_type_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'not_null', 'entity_type_id', count(*) FILTER (WHERE entity_type_id IS NULL) FROM fact_individual_contribution
UNION ALL SELECT 'fact_individual_contribution', 'unique', 'id', count(*) FROM (SELECT id FROM fact_individual_contribution WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'committee_id', count(*) FROM fact_individual_contribution m WHERE m.committee_id IS NOT NULL AND m.committee_id NOT IN (SELECT id FROM dim_committee)
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'state_id', count(*) FROM fact_individual_contribution m WHERE m.state_id IS NOT NULL AND m.state_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'state')
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'amendment_indicator_id', count(*) FROM fact_individual_contribution m WHERE m.amendment_indicator_id IS NOT NULL AND m.amendment_indicator_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'amendment_code')
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'report_type_id', count(*) FROM fact_individual_contribution m WHERE m.report_type_id IS NOT NULL AND m.report_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'report_type')
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'primary_general_indicator_id', count(*) FROM fact_individual_contribution m WHERE m.primary_general_indicator_id IS NOT NULL AND m.primary_general_indicator_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'primary_general_indicator')
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'transaction_type_id', count(*) FROM fact_individual_contribution m WHERE m.transaction_type_id IS NOT NULL AND m.transaction_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'transaction_type')
UNION ALL SELECT 'fact_individual_contribution', 'relationships', 'entity_type_id', count(*) FROM fact_individual_contribution m WHERE m.entity_type_id IS NOT NULL AND m.entity_type_id NOT IN (SELECT id FROM code_ids WHERE list_name = 'entity_type')
UNION ALL SELECT 'dim_candidate', 'unique_combination', 'cand_id,source_file_year', count(*) FROM (SELECT cand_id, source_file_year FROM dim_candidate GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dim_committee', 'unique_combination', 'cmte_id,source_file_year', count(*) FROM (SELECT cmte_id, source_file_year FROM dim_committee GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'dim_candidate', 'rowcount_match_with_default', 'candidate', CASE WHEN (SELECT count(*) FROM dim_candidate) <> (SELECT count(*) FROM candidate) + 1 THEN 1 ELSE 0 END
UNION ALL SELECT 'dim_committee', 'rowcount_match_with_default', 'committee', CASE WHEN (SELECT count(*) FROM dim_committee) <> (SELECT count(*) FROM committee) + 1 THEN 1 ELSE 0 END
UNION ALL SELECT 'fact_committee_contribution', 'rowcount_match', 'committee_contribution', CASE WHEN (SELECT count(*) FROM fact_committee_contribution) <> (SELECT count(*) FROM committee_contribution) THEN 1 ELSE 0 END
UNION ALL SELECT 'fact_individual_contribution', 'rowcount_match', 'individual_contribution', CASE WHEN (SELECT count(*) FROM fact_individual_contribution) <> (SELECT count(*) FROM individual_contribution) THEN 1 ELSE 0 END
UNION ALL SELECT 'candidate_view', 'rowcount_match', 'dim_candidate', CASE WHEN (SELECT count(*) FROM candidate_view) <> (SELECT count(*) FROM dim_candidate) THEN 1 ELSE 0 END
UNION ALL SELECT 'committee_view', 'rowcount_match', 'dim_committee', CASE WHEN (SELECT count(*) FROM committee_view) <> (SELECT count(*) FROM dim_committee) THEN 1 ELSE 0 END
UNION ALL SELECT 'contribution_view', 'rowcount_match', 'fact_committee_contribution', CASE WHEN (SELECT count(*) FROM contribution_view) <> (SELECT count(*) FROM fact_committee_contribution) THEN 1 ELSE 0 END
)
) report GROUP BY model
