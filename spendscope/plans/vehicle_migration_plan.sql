WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM contract_actions),
now AS (SELECT * FROM versions WHERE version = 1),
sold AS (
    SELECT product_or_service_code, naics_code, official_bic_contract AS vehicle, coalesce(sum(dollars_obligated), 0) AS dollars
    FROM now WHERE date_signed BETWEEN '2014-10-01' AND '2015-09-30' AND official_bic_contract <> ''
    GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER pair AS candidates, row_number() OVER (pair ORDER BY dollars DESC, vehicle) AS place
    FROM sold WINDOW pair AS (PARTITION BY product_or_service_code, naics_code)),
unplaced AS (
    SELECT agency_id, product_or_service_code, naics_code, coalesce(sum(dollars_obligated), 0) AS open_dollars, count(*) AS open_rows
    FROM now WHERE date_signed BETWEEN '2015-10-01' AND '2016-09-30' AND coalesce(official_bic_contract, '') = ''
    GROUP BY ALL)
SELECT agency_id, product_or_service_code, naics_code, open_dollars, open_rows, candidates, vehicle, dollars AS vehicle_dollars
FROM unplaced JOIN ranked USING (product_or_service_code, naics_code) WHERE place = 1
