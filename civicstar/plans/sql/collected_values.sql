-- Per committee id: all party codes (NULLs kept) and the sorted distinct codes.
SELECT cmte_id, list(cmte_pty_affiliation) AS party_list,
       coalesce(list_sort(list(DISTINCT cmte_pty_affiliation) FILTER (WHERE cmte_pty_affiliation IS NOT NULL)), [])
         || CASE WHEN count(*) > count(cmte_pty_affiliation) THEN [NULL] ELSE [] END AS party_unique
FROM committee GROUP BY cmte_id
