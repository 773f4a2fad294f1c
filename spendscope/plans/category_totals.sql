SELECT level_1_category, CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS cat_total, COUNT(*) AS "rows"
FROM contract_actions
WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND level_1_category IS NOT NULL
GROUP BY level_1_category
