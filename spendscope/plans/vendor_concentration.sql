WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM contract_actions),
now AS (SELECT * FROM versions WHERE version = 1),
vendors AS (
    SELECT contract_name, year(date_signed + INTERVAL 3 MONTH)::INT AS fiscal_year, vendor_duns, sum(dollars_obligated) AS dollars
    FROM now WHERE contract_name IS NOT NULL AND date_signed BETWEEN '2011-10-01' AND '2017-09-30'
    GROUP BY ALL),
ranked AS (
    SELECT *, coalesce(vendor_duns IS NOT NULL AND dollars > 0, false) AS counts,
           row_number() OVER (PARTITION BY contract_name, fiscal_year, counts ORDER BY dollars DESC) AS place
    FROM vendors),
sums AS (
    SELECT contract_name, fiscal_year, count(*) FILTER (WHERE counts) AS vendors,
           coalesce(sum(dollars) FILTER (WHERE counts), 0) AS total_dollars,
           coalesce(sum(dollars) FILTER (WHERE counts AND place <= 4), 0) AS top_dollars
    FROM ranked GROUP BY ALL)
SELECT *, top_dollars::DOUBLE / nullif(total_dollars, 0)::DOUBLE AS top_share FROM sums
