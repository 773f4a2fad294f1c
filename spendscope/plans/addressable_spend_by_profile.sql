WITH kestrel_footprint AS (
    SELECT DISTINCT product_or_service_code AS psc, naics_code AS naics
    FROM contract_actions
    WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
)
SELECT 'KESTREL' AS vehicle, 'O' AS size, 'NO' AS women, 'NO' AS veteran,
       CAST(COALESCE(SUM(a.dollars_obligated), 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       COUNT(a.record_id) AS "rows"
FROM contract_actions a
JOIN kestrel_footprint f ON a.product_or_service_code = f.psc AND a.naics_code = f.naics
WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
  AND COALESCE(NULLIF(a.co_bus_size_determination_code, ''), 'O') = 'O'
  AND COALESCE(NULLIF(a.women_owned_flag, ''), 'NO') = 'NO'
  AND COALESCE(NULLIF(a.veteran_owned_flag, ''), 'NO') = 'NO'
