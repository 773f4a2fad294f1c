SELECT official_bic_contract, COUNT(*) AS "rows"
FROM contract_actions
WHERE official_bic_contract IS NOT NULL AND official_bic_contract <> ''
GROUP BY official_bic_contract
