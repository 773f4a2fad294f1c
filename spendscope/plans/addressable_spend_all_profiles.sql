WITH fp AS (
    SELECT DISTINCT contract_name, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND contract_name IS NOT NULL AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
profiles AS (
    SELECT * FROM (VALUES ('O'), ('S')) s(size), (VALUES ('YES'), ('NO')) w(women), (VALUES ('YES'), ('NO')) v(veteran)
),
grid AS (
    SELECT DISTINCT fp.contract_name, p.size, p.women, p.veteran FROM fp, profiles p
),
testing AS (
    SELECT product_or_service_code, naics_code, dollars_obligated,
           COALESCE(NULLIF(co_bus_size_determination_code, ''), 'O') AS size, COALESCE(NULLIF(women_owned_flag, ''), 'NO') AS women, COALESCE(NULLIF(veteran_owned_flag, ''), 'NO') AS veteran
    FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
),
spend AS (
    SELECT fp.contract_name, t.size, t.women, t.veteran,
           SUM(t.dollars_obligated) AS dollars, COUNT(*) AS n
    FROM fp JOIN testing t USING (product_or_service_code, naics_code)
    GROUP BY ALL
)
SELECT g.contract_name, g.size, g.women, g.veteran,
       CAST(COALESCE(s.dollars, 0) AS DECIMAL(28, 2)) AS addressable_dollars,
       COALESCE(s.n, 0) AS "rows"
FROM grid g LEFT JOIN spend s USING (contract_name, size, women, veteran)
