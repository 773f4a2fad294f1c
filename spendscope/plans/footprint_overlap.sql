WITH fp AS (
    SELECT DISTINCT official_bic_contract AS vehicle, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract IS NOT NULL AND official_bic_contract <> '' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
sizes AS (SELECT vehicle, COUNT(*) AS combos FROM fp GROUP BY ALL)
SELECT a.vehicle AS vehicle_a, b.vehicle AS vehicle_b, COUNT(*) AS shared_combos,
       ANY_VALUE(sa.combos) AS a_combos, ANY_VALUE(sb.combos) AS b_combos
FROM fp a JOIN fp b USING (product_or_service_code, naics_code)
JOIN sizes sa ON sa.vehicle = a.vehicle
JOIN sizes sb ON sb.vehicle = b.vehicle
WHERE a.vehicle COLLATE C < b.vehicle COLLATE C
GROUP BY a.vehicle, b.vehicle
