WITH fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30'
      AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
)
SELECT fp.contract_name, a.level_1_category,
       CAST(SUM(a.dollars_obligated) AS DECIMAL(28, 2)) AS addressable_dollars, COUNT(*) AS "rows"
FROM fp
JOIN contract_actions a USING (product_or_service_code, naics_code)
WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
GROUP BY fp.contract_name, a.level_1_category
