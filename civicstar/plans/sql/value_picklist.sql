-- Occupations matching 'retired' or 'engineer' (case ignored) with row counts.
SELECT occupation, count(*) AS row_count FROM individual_contribution
WHERE contains(lower(occupation), 'retired') OR contains(lower(occupation), 'engineer')
GROUP BY occupation ORDER BY occupation LIMIT 100
