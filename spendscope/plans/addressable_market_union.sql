WITH ufp AS (
    SELECT DISTINCT product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract IS NOT NULL AND official_bic_contract <> '' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
testing AS (SELECT * FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30')
SELECT
    (SELECT CAST(COALESCE(SUM(t.dollars_obligated), 0) AS DECIMAL(28, 2)) FROM testing t
      WHERE EXISTS (SELECT 1 FROM ufp u WHERE u.product_or_service_code = t.product_or_service_code
                                          AND u.naics_code = t.naics_code)) AS addressable_dollars,
    (SELECT COUNT(*) FROM testing t
      WHERE EXISTS (SELECT 1 FROM ufp u WHERE u.product_or_service_code = t.product_or_service_code
                                          AND u.naics_code = t.naics_code)) AS "rows",
    (SELECT CAST(COALESCE(SUM(dollars_obligated), 0) AS DECIMAL(28, 2)) FROM testing) AS total_dollars,
    (SELECT COUNT(*) FROM testing) AS total_rows
