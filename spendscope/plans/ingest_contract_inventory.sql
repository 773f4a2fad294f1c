SELECT DISTINCT * FROM contract_inventory
