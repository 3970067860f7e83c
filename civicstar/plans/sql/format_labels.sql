-- The state-by-cycle pivot rendered as display labels.
WITH r AS (SELECT *, CASE WHEN regexp_full_match(trim(transaction_amt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND abs(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2)) < 100000000 THEN CAST(round(TRY_CAST(trim(transaction_amt) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) ELSE CAST(0 AS DECIMAL(10,2)) END AS amount FROM individual_contribution),
l AS (SELECT state, source_file_year, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20,2)) AS amount_sum,
             avg(CAST(amount AS DOUBLE)) AS amount_avg
      FROM r WHERE entity_tp IN ('IND') GROUP BY state, source_file_year)
SELECT coalesce(regexp_replace(state, '[\r\n]', ' ', 'g'), chr(9216)) AS state_label,
       coalesce(regexp_replace(source_file_year, '[\r\n]', ' ', 'g'), chr(9216)) AS cycle_label,
       format('{:,}', row_count) AS count_label,
       format('{:,.2f}', CAST(round(CAST(amount_sum AS DECIMAL(38,10)), 2) AS DOUBLE)) AS amount_label,
       format('{:,.2f}', CAST(round(CAST(amount_avg AS DECIMAL(38,10)), 2) AS DOUBLE)) AS avg_label
FROM l
