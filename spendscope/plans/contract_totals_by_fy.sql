SELECT contract_name, CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
       CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS total, COUNT(*) AS "rows"
FROM contract_actions
WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' AND contract_name IS NOT NULL
GROUP BY ALL
