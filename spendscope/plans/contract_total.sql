SELECT 'KESTREL' AS vehicle, CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28, 2)) AS total,
       COUNT(*) AS "rows"
FROM contract_actions WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30'
