WITH current_actions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY agency_id, piid, modification_number
            ORDER BY last_modified_ts DESC, record_id DESC) AS rn
        FROM contract_actions)
    WHERE rn = 1
)
SELECT record_id, agency_id, piid, modification_number, reference_piid, date_signed, last_modified_ts, dollars_obligated, product_or_service_code, naics_code, co_bus_size_determination_code, women_owned_flag, veteran_owned_flag, eight_a_flag, contract_name, official_bic_contract, managing_agency, level_1_category, vendor_duns, vendor_name, funding_agency_name, description_of_requirement FROM current_actions
