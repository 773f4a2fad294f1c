SELECT DISTINCT record_id, reason FROM (
    SELECT record_id, 'missing_date' AS reason FROM contract_actions WHERE date_signed IS NULL
    UNION ALL
    SELECT record_id, 'date_out_of_range' FROM contract_actions
     WHERE date_signed < DATE '2011-10-01' OR date_signed > DATE '2017-09-30'
    UNION ALL
    SELECT record_id, 'missing_amount' FROM contract_actions WHERE dollars_obligated IS NULL
    UNION ALL
    SELECT record_id, 'missing_combo' FROM contract_actions
     WHERE product_or_service_code IS NULL OR product_or_service_code IN ('', 'NA')
        OR naics_code IS NULL OR naics_code IN ('', 'NA')
    UNION ALL
    SELECT record_id, 'bad_flag' FROM contract_actions
     WHERE (co_bus_size_determination_code IS NOT NULL AND co_bus_size_determination_code NOT IN ('', 'S', 'O'))
        OR (women_owned_flag IS NOT NULL AND women_owned_flag NOT IN ('', 'YES', 'NO'))
        OR (veteran_owned_flag IS NOT NULL AND veteran_owned_flag NOT IN ('', 'YES', 'NO'))
        OR (eight_a_flag IS NOT NULL AND eight_a_flag NOT IN ('', 'YES', 'NO'))
)
