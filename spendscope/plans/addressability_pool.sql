WITH bic_fp AS (
    SELECT DISTINCT official_bic_contract, product_or_service_code, naics_code
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract IS NOT NULL AND official_bic_contract <> '' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
),
profiles AS (
    SELECT * FROM (VALUES ('O'), ('S')) s(size), (VALUES ('YES'), ('NO')) w(women), (VALUES ('YES'), ('NO')) v(veteran)
),
pool AS (
    SELECT f.official_bic_contract, f.product_or_service_code, f.naics_code, p.size, p.women, p.veteran,
           f.product_or_service_code || '_' || f.naics_code || '_' || p.size || '_' || p.women || '_' || p.veteran AS add_key
    FROM bic_fp f, profiles p
),
testing AS (
    SELECT product_or_service_code, naics_code, COALESCE(NULLIF(co_bus_size_determination_code, ''), 'O') AS size, COALESCE(NULLIF(women_owned_flag, ''), 'NO') AS women, COALESCE(NULLIF(veteran_owned_flag, ''), 'NO') AS veteran,
           SUM(dollars_obligated) AS dollars, COUNT(*) AS n
    FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30' AND product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
    GROUP BY ALL
),
priced AS (
    SELECT p.official_bic_contract, p.product_or_service_code, p.naics_code, p.add_key,
           COALESCE(t.dollars, 0) AS dollars, COALESCE(t.n, 0) AS n
    FROM pool p LEFT JOIN testing t USING (product_or_service_code, naics_code, size, women, veteran)
)
SELECT official_bic_contract, product_or_service_code, naics_code, size, women, veteran, add_key FROM pool
