WITH yr AS (SELECT * FROM contract_actions WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30'),
veh AS (
    SELECT contract_name,
           COALESCE(SUM(dollars_obligated), 0) AS contract_total,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE product_or_service_code IS NOT NULL AND naics_code IS NOT NULL), 0) AS footprint_total
    FROM yr WHERE contract_name IS NOT NULL GROUP BY ALL
),
fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM yr WHERE contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
mkt AS (
    SELECT fp.contract_name, SUM(y.dollars_obligated) AS market_total
    FROM fp JOIN yr y USING (product_or_service_code, naics_code)
    GROUP BY ALL
)
SELECT v.contract_name,
       CAST(v.contract_total AS DECIMAL(28, 2)) AS contract_total,
       CAST(v.footprint_total AS DECIMAL(28, 2)) AS footprint_total,
       CAST(v.contract_total - v.footprint_total AS DECIMAL(28, 2)) AS null_code_dollars,
       CAST(COALESCE(m.market_total, 0) AS DECIMAL(28, 2)) AS market_total
FROM veh v LEFT JOIN mkt m USING (contract_name)
