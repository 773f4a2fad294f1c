WITH kestrel_footprint AS (
    SELECT DISTINCT product_or_service_code AS psc, naics_code AS naics
    FROM contract_actions
    WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
spend AS (
    SELECT COALESCE(SUM(a.dollars_obligated), 0) AS addressable_dollars
    FROM contract_actions a
    JOIN kestrel_footprint f ON a.product_or_service_code = f.psc AND a.naics_code = f.naics
    WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
)
SELECT 'KESTREL' AS vehicle,
       (SELECT COUNT(*) FROM contract_actions WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30') AS training_rows,
       (SELECT COUNT(*) FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30') AS testing_rows,
       (SELECT COUNT(*) FROM kestrel_footprint) AS footprint_combos,
       (SELECT CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28, 2)) FROM contract_actions
         WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30') AS contract_total,
       (SELECT CAST(addressable_dollars AS DECIMAL(28, 2)) FROM spend) AS addressable_dollars
