-- Cycle-versioned committee dimension with its default member.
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
)
SELECT * FROM dim_committee
