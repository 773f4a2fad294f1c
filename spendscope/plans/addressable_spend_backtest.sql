WITH yr AS (
    SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fy, * FROM contract_actions WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30'
),
fp AS (
    SELECT DISTINCT contract_name, fy + 1 AS testing_year, product_or_service_code, naics_code
    FROM yr WHERE contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL AND fy BETWEEN 2012 AND 2016
),
sizes AS (SELECT contract_name, testing_year, COUNT(*) AS footprint_combos FROM fp GROUP BY ALL),
spend AS (
    SELECT fp.contract_name, fp.testing_year, SUM(y.dollars_obligated) AS dollars
    FROM fp JOIN yr y ON y.fy = fp.testing_year
        AND y.product_or_service_code = fp.product_or_service_code AND y.naics_code = fp.naics_code
    GROUP BY ALL
),
own AS (
    SELECT contract_name, fy AS testing_year, SUM(dollars_obligated) AS vehicle_dollars
    FROM yr WHERE contract_name IS NOT NULL GROUP BY ALL
)
SELECT z.contract_name, CAST(z.testing_year AS INTEGER) AS testing_year, z.footprint_combos,
       CAST(COALESCE(s.dollars, 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       CAST(COALESCE(o.vehicle_dollars, 0) AS DECIMAL(28, 2)) AS vehicle_dollars
FROM sizes z
LEFT JOIN spend s USING (contract_name, testing_year)
LEFT JOIN own o USING (contract_name, testing_year)
