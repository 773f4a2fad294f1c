SELECT MIN(date_signed) AS first_date, MAX(date_signed) AS last_date,
       COUNT(*) AS "rows", COUNT(*) FILTER (WHERE date_signed IS NULL) AS null_dates
FROM contract_actions
