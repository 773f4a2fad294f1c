SELECT DISTINCT contract_name, product_or_service_code, naics_code
FROM contract_actions
WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
