WITH years AS (SELECT CAST(range AS INTEGER) AS fiscal_year FROM range(2012, 2018)),
s AS (
    SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, COUNT(*) AS n, MIN(date_signed) AS first_date, MAX(date_signed) AS last_date
    FROM contract_actions WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' GROUP BY ALL
)
SELECT y.fiscal_year, COALESCE(s.n, 0) AS "rows", s.first_date, s.last_date
FROM years y LEFT JOIN s USING (fiscal_year)
