SELECT official_bic_contract, product_or_service_code, naics_code,
       co_bus_size_determination_code, women_owned_flag, veteran_owned_flag, eight_a_flag,
       CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS obligations, COUNT(*) AS "rows"
FROM contract_actions
WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract IS NOT NULL AND official_bic_contract <> ''
GROUP BY ALL
