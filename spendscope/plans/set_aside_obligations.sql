SELECT 'KESTREL' AS official_bic_contract, TRUE AS sb, TRUE AS wo, FALSE AS vo, FALSE AS eighta,
       product_or_service_code, naics_code,
       CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS obligations, COUNT(*) AS "rows"
FROM contract_actions
WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract = 'KESTREL'
  AND co_bus_size_determination_code = 'S' AND women_owned_flag = 'YES'
GROUP BY ALL
