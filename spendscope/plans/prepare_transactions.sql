SELECT record_id,
       CASE WHEN date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' THEN 'training' ELSE 'testing' END AS split,
       date_signed, dollars_obligated, product_or_service_code, naics_code,
       COALESCE(NULLIF(co_bus_size_determination_code, ''), 'O') AS co_bus_size_determination_code,
       COALESCE(NULLIF(women_owned_flag, ''), 'NO') AS women_owned_flag,
       COALESCE(NULLIF(veteran_owned_flag, ''), 'NO') AS veteran_owned_flag,
       eight_a_flag, contract_name, official_bic_contract, reference_piid, level_1_category,
       product_or_service_code || '_' || naics_code || '_' || COALESCE(NULLIF(co_bus_size_determination_code, ''), 'O') || '_' || COALESCE(NULLIF(women_owned_flag, ''), 'NO') || '_' || COALESCE(NULLIF(veteran_owned_flag, ''), 'NO') AS add_key
FROM contract_actions
WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2016-09-30'
