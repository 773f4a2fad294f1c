WITH reports AS (
    SELECT y::INT AS fiscal_year, m::INT AS months_after, (make_date(y, 10, 1) + to_months(m::INT))::TIMESTAMP AT TIME ZONE 'UTC' AS cutoff
    FROM range(2012, 2018) years(y), unnest([0, 3, 6, 12, 24]) after(m)),
cutoffs AS (SELECT DISTINCT cutoff FROM reports UNION ALL SELECT NULL),
ranked AS (
    SELECT cutoff, date_signed, dollars_obligated, row_number() OVER (
        PARTITION BY cutoff, agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM cutoffs JOIN contract_actions ON cutoff IS NULL OR last_modified_ts < cutoff),
sums AS (
    SELECT cutoff, year(date_signed + INTERVAL 3 MONTH) AS fiscal_year, count(*) AS actions, coalesce(sum(dollars_obligated), 0) AS dollars
    FROM ranked WHERE version = 1 GROUP BY ALL)
SELECT r.fiscal_year, months_after, coalesce(k.actions, 0) AS known_actions, coalesce(k.dollars, 0) AS known_dollars,
       coalesce(f.actions, 0) AS final_actions, coalesce(f.dollars, 0) AS final_dollars,
       coalesce(k.dollars, 0)::DOUBLE / nullif(f.dollars, 0)::DOUBLE AS known_share
FROM reports r
LEFT JOIN sums k ON k.cutoff = r.cutoff AND k.fiscal_year = r.fiscal_year
LEFT JOIN sums f ON f.cutoff IS NULL AND f.fiscal_year = r.fiscal_year
