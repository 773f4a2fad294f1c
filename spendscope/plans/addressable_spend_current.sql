WITH current_actions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY agency_id, piid, modification_number
            ORDER BY last_modified_ts DESC, record_id DESC) AS rn
        FROM contract_actions)
    WHERE rn = 1
),
fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM current_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
sizes AS (SELECT contract_name, COUNT(*) AS footprint_combos FROM fp GROUP BY ALL),
spend AS (
    SELECT fp.contract_name, SUM(a.dollars_obligated) AS dollars, COUNT(*) AS n
    FROM fp JOIN current_actions a USING (product_or_service_code, naics_code)
    WHERE a.date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
    GROUP BY ALL
)
SELECT z.contract_name, z.footprint_combos,
       CAST(COALESCE(s.dollars, 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       COALESCE(s.n, 0) AS "rows"
FROM sizes z LEFT JOIN spend s USING (contract_name)
