-- Calendar attributes of each distinct valid transaction date.
WITH d AS (SELECT CASE WHEN regexp_full_match(transaction_dt, '[0-9]{8}') THEN CAST(try_strptime(transaction_dt, '%m%d%Y') AS DATE) END AS transaction_date FROM individual_contribution)
SELECT transaction_date, strftime(transaction_date, '%Y-%m-%d') AS iso_date,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(isoyear(transaction_date) AS INTEGER) AS iso_year,
       'Q' || quarter(transaction_date) AS quarter, CAST(month(transaction_date) AS INTEGER) AS month,
       monthname(transaction_date) AS month_name, left(monthname(transaction_date), 3) AS month_short,
       CAST(weekofyear(transaction_date) AS INTEGER) AS week, CAST(dayofyear(transaction_date) AS INTEGER) AS day_of_year,
       CAST(dayofmonth(transaction_date) AS INTEGER) AS day_of_month,
       CAST(dayofweek(transaction_date) AS INTEGER) AS day_of_week,
       CAST(isodow(transaction_date) AS INTEGER) AS iso_day_of_week, dayname(transaction_date) AS day_name,
       count(*) AS row_count
FROM d WHERE transaction_date IS NOT NULL GROUP BY transaction_date
