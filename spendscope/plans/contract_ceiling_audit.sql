WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM contract_actions),
now AS (SELECT * FROM versions WHERE version = 1),
listings AS (SELECT DISTINCT contract_name, unique_contract_id, effective_date, expiration_date, ceiling_amount FROM contract_inventory)
SELECT l.contract_name, unique_contract_id, effective_date, expiration_date, ceiling_amount,
       coalesce(sum(dollars_obligated), 0) AS obligated_dollars,
       coalesce(sum(dollars_obligated), 0) > ceiling_amount AS over_ceiling,
       count(*) FILTER (WHERE modification_number = '0') AS orders,
       count(*) FILTER (WHERE modification_number = '0' AND (date_signed < effective_date OR date_signed > expiration_date)) AS outside_orders
FROM listings l LEFT JOIN now ON reference_piid = unique_contract_id
GROUP BY 1, 2, 3, 4, 5
