WITH fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30'
      AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
testing AS (
    SELECT * FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
),
t AS (
    SELECT fp.contract_name,
           COALESCE(SUM(a.dollars_obligated), 0) AS addressable_dollars,
           COALESCE(SUM(a.dollars_obligated) FILTER (WHERE a.contract_name = fp.contract_name), 0) AS captured_dollars
    FROM fp
    LEFT JOIN testing a USING (product_or_service_code, naics_code)
    GROUP BY fp.contract_name
)
SELECT contract_name,
       CAST(addressable_dollars AS DECIMAL(28, 2)) AS addressable_dollars,
       CAST(captured_dollars AS DECIMAL(28, 2)) AS captured_dollars,
       CASE WHEN addressable_dollars <> 0
            THEN CAST(captured_dollars AS DOUBLE) / CAST(addressable_dollars AS DOUBLE) END AS capture_rate
FROM t
