WITH kestrel_footprint AS (
    SELECT DISTINCT product_or_service_code AS psc, naics_code AS naics
    FROM contract_actions
    WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
)
SELECT a.contract_name, CAST(SUM(a.dollars_obligated) AS DECIMAL(28, 2)) AS obligations, COUNT(*) AS "rows"
FROM contract_actions a
JOIN kestrel_footprint f ON a.product_or_service_code = f.psc AND a.naics_code = f.naics
WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
GROUP BY a.contract_name
