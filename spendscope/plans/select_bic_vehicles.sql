SELECT DISTINCT contract_name, unique_contract_id
FROM contract_inventory WHERE managing_agency = 'GSA' AND tier = 'BIC'
