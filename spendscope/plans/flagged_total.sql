WITH bic_ids AS (
    SELECT DISTINCT contract_name AS vehicle, unique_contract_id AS id
    FROM contract_inventory
    WHERE managing_agency = 'GSA' AND tier = 'BIC'
),
yr AS (
    SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, * FROM contract_actions WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
),
veh AS (
    SELECT y.fiscal_year, b.vehicle, y.product_or_service_code, y.naics_code,
           COALESCE(SUM(y.dollars_obligated), 0) AS vehicle_dollars, COUNT(*) AS vehicle_count
    FROM yr y JOIN bic_ids b ON y.reference_piid = b.id
    WHERE y.product_or_service_code IS NOT NULL AND y.naics_code IS NOT NULL
    GROUP BY ALL
),
mkt AS (
    SELECT fiscal_year, product_or_service_code, naics_code, COUNT(*) AS market_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE co_bus_size_determination_code = 'S'), 0) AS s_dollars,
           COUNT(*) FILTER (WHERE co_bus_size_determination_code = 'S') AS s_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE co_bus_size_determination_code = 'O'), 0) AS o_dollars,
           COUNT(*) FILTER (WHERE co_bus_size_determination_code = 'O') AS o_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE women_owned_flag = 'YES'), 0) AS wy_dollars,
           COUNT(*) FILTER (WHERE women_owned_flag = 'YES') AS wy_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE women_owned_flag = 'NO'), 0) AS wn_dollars,
           COUNT(*) FILTER (WHERE women_owned_flag = 'NO') AS wn_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE veteran_owned_flag = 'YES'), 0) AS vy_dollars,
           COUNT(*) FILTER (WHERE veteran_owned_flag = 'YES') AS vy_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE veteran_owned_flag = 'NO'), 0) AS vn_dollars,
           COUNT(*) FILTER (WHERE veteran_owned_flag = 'NO') AS vn_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE eight_a_flag = 'YES'), 0) AS ey_dollars,
           COUNT(*) FILTER (WHERE eight_a_flag = 'YES') AS ey_count,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE eight_a_flag = 'NO'), 0) AS en_dollars,
           COUNT(*) FILTER (WHERE eight_a_flag = 'NO') AS en_count
    FROM yr
    WHERE product_or_service_code IS NOT NULL AND naics_code IS NOT NULL
    GROUP BY ALL
),
year_total AS (
    SELECT fiscal_year, SUM(dollars_obligated) AS total FROM yr GROUP BY ALL
),
prof AS (
    SELECT v.fiscal_year, v.vehicle, v.product_or_service_code, v.naics_code,
           v.product_or_service_code || '_' || v.naics_code AS psc_naics,
           v.vehicle_dollars, v.vehicle_count, m.market_count,
           CASE WHEN t.total <> 0 THEN CAST(v.vehicle_dollars AS DOUBLE) / CAST(t.total AS DOUBLE) END AS proportion,
           CAST(v.vehicle_count AS DOUBLE) / CAST(m.market_count AS DOUBLE) AS frequency,
           m.* EXCLUDE (fiscal_year, product_or_service_code, naics_code, market_count)
    FROM veh v
    JOIN mkt m USING (fiscal_year, product_or_service_code, naics_code)
    LEFT JOIN year_total t USING (fiscal_year)
),
ranked AS (
    SELECT fiscal_year, vehicle, frequency,
           row_number() OVER (PARTITION BY fiscal_year, vehicle ORDER BY frequency) - 1 AS r,
           COUNT(*) OVER (PARTITION BY fiscal_year, vehicle) AS n
    FROM prof
),
stats AS (
    SELECT fiscal_year, vehicle, ANY_VALUE(n) AS combos,
           (ANY_VALUE(n) - 1) * 0.05 AS h_lo, (ANY_VALUE(n) - 1) * 0.95 AS h_hi,
           MAX(frequency) FILTER (WHERE r = floor((n - 1) * 0.05)) AS lo_a,
           MAX(frequency) FILTER (WHERE r = ceil((n - 1) * 0.05)) AS lo_b,
           MAX(frequency) FILTER (WHERE r = floor((n - 1) * 0.95)) AS hi_a,
           MAX(frequency) FILTER (WHERE r = ceil((n - 1) * 0.95)) AS hi_b
    FROM ranked GROUP BY ALL
),
thr AS (
    SELECT fiscal_year, vehicle, combos,
           CASE WHEN lo_a = lo_b THEN lo_a ELSE lo_a + (h_lo - floor(h_lo)) * (lo_b - lo_a) END AS lower,
           CASE WHEN hi_a = hi_b THEN hi_a ELSE hi_a + (h_hi - floor(h_hi)) * (hi_b - hi_a) END AS upper
    FROM stats
),
kept AS (
    SELECT p.*, t.lower FROM prof p JOIN thr t USING (fiscal_year, vehicle) WHERE p.frequency >= t.lower
)
SELECT vehicle, CAST(SUM(s_dollars) AS DECIMAL(28, 2)) AS flagged_dollars, SUM(s_count) AS flagged_rows
FROM kept GROUP BY vehicle
