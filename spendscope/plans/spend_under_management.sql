WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM contract_actions),
now AS (SELECT * FROM versions WHERE version = 1),
tiers AS (
    SELECT unique_contract_id, min(CASE tier WHEN 'BIC' THEN 1 WHEN 'TIER2' THEN 2 WHEN 'TIER1' THEN 3 END) AS place
    FROM contract_inventory GROUP BY ALL),
sums AS (
    SELECT year(date_signed + INTERVAL 3 MONTH)::INT AS fiscal_year, agency_id, level_1_category, count(*) AS actions,
           coalesce(sum(dollars_obligated) FILTER (WHERE place = 1), 0) AS bic_dollars,
           coalesce(sum(dollars_obligated) FILTER (WHERE place = 2), 0) AS tier2_dollars,
           coalesce(sum(dollars_obligated) FILTER (WHERE place = 3), 0) AS tier1_dollars,
           coalesce(sum(dollars_obligated) FILTER (WHERE place IS NULL), 0) AS unmanaged_dollars,
           coalesce(sum(dollars_obligated), 0) AS total_dollars
    FROM now LEFT JOIN tiers ON reference_piid = unique_contract_id
    WHERE date_signed BETWEEN '2011-10-01' AND '2017-09-30'
    GROUP BY ALL)
SELECT *, (total_dollars - unmanaged_dollars)::DOUBLE / nullif(total_dollars, 0)::DOUBLE AS managed_share FROM sums
