SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, product_or_service_code, naics_code,
       CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS market_dollars, COUNT(*) AS market_rows,
       CAST(COALESCE(SUM(dollars_obligated) FILTER (WHERE co_bus_size_determination_code = 'S'), 0) AS DECIMAL(28, 2)) AS small_dollars,
       COUNT(*) FILTER (WHERE co_bus_size_determination_code = 'S') AS small_rows
FROM contract_actions
WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
GROUP BY ALL
