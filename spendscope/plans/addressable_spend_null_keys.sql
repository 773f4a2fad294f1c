WITH fp AS (
    SELECT DISTINCT product_or_service_code AS psc, naics_code AS naics
    FROM contract_actions
    WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30'
)
SELECT 'KESTREL' AS vehicle,
       CAST(COALESCE(SUM(a.dollars_obligated), 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       COUNT(a.record_id) AS "rows"
FROM contract_actions a
JOIN fp ON a.product_or_service_code IS NOT DISTINCT FROM fp.psc AND a.naics_code IS NOT DISTINCT FROM fp.naics
WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
