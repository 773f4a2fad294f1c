WITH vehicles AS (
    SELECT DISTINCT contract_name FROM contract_inventory WHERE managing_agency = 'GSA'
),
fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
sizes AS (SELECT contract_name, COUNT(*) AS footprint_combos FROM fp GROUP BY ALL),
spend AS (
    SELECT fp.contract_name, SUM(a.dollars_obligated) AS dollars, COUNT(*) AS n
    FROM fp JOIN contract_actions a USING (product_or_service_code, naics_code)
    WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
    GROUP BY ALL
)
SELECT v.contract_name, COALESCE(z.footprint_combos, 0) AS footprint_combos,
       CAST(COALESCE(s.dollars, 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       COALESCE(s.n, 0) AS "rows"
FROM vehicles v LEFT JOIN sizes z USING (contract_name) LEFT JOIN spend s USING (contract_name)
