WITH action_names AS (
    SELECT contract_name AS name FROM contract_actions
    UNION ALL
    SELECT official_bic_contract FROM contract_actions WHERE official_bic_contract IS DISTINCT FROM contract_name),
names AS (
    SELECT name, sum(a)::BIGINT AS action_rows, sum(i)::BIGINT AS inventory_rows, lower(trim(name, ' ')) AS spelling
    FROM (SELECT name, 1 AS a, 0 AS i FROM action_names UNION ALL SELECT contract_name, 0, 1 FROM contract_inventory)
    WHERE trim(name, ' ') <> ''
    GROUP BY name)
SELECT name, first_value(name) OVER (PARTITION BY spelling ORDER BY action_rows + inventory_rows DESC, name) AS vehicle,
       action_rows, inventory_rows, sum(inventory_rows) OVER (PARTITION BY spelling) > 0 AS in_inventory
FROM names
