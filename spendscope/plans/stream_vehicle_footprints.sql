SELECT contract_name, product_or_service_code, naics_code,
       MIN(date_signed) AS first_signed, MIN(last_modified_ts) AS first_recorded, COUNT(*) AS "rows"
FROM contract_actions
WHERE contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
GROUP BY ALL
