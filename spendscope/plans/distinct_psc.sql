SELECT product_or_service_code, COUNT(*) AS "rows"
FROM contract_actions GROUP BY product_or_service_code
