WITH settings AS (
    SELECT * FROM (VALUES (FALSE), (TRUE)) a(sb), (VALUES (FALSE), (TRUE)) b(wo),
                  (VALUES (FALSE), (TRUE)) c(vo), (VALUES (FALSE), (TRUE)) d(eighta)
),
yr AS (
    SELECT * FROM contract_actions
    WHERE date_signed BETWEEN DATE '2014-10-01' AND DATE '2015-09-30' AND official_bic_contract IS NOT NULL AND official_bic_contract <> ''
)
SELECT y.official_bic_contract, s.sb, s.wo, s.vo, s.eighta, y.product_or_service_code, y.naics_code,
       CAST(SUM(y.dollars_obligated) AS DECIMAL(28, 2)) AS obligations, COUNT(*) AS "rows"
FROM yr y JOIN settings s
  ON (NOT s.sb OR y.co_bus_size_determination_code IS NOT DISTINCT FROM 'S')
 AND (NOT s.wo OR y.women_owned_flag IS NOT DISTINCT FROM 'YES')
 AND (NOT s.vo OR y.veteran_owned_flag IS NOT DISTINCT FROM 'YES')
 AND (NOT s.eighta OR y.eight_a_flag IS NOT DISTINCT FROM 'YES')
GROUP BY ALL
