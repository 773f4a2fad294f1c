SELECT DISTINCT contract_name, product_or_service_code, naics_code,
       'O' AS co_bus_size_determination_code, 'NO' AS women_owned_flag, 'NO' AS veteran_owned_flag,
       product_or_service_code || '_' || naics_code || '_O_NO_NO' AS add_key
FROM contract_actions
WHERE contract_name = 'KESTREL' AND date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
