WITH RECURSIVE versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY agency_id, piid, modification_number ORDER BY last_modified_ts DESC, record_id DESC) AS version
    FROM contract_actions),
now AS (SELECT * FROM versions WHERE version = 1),
named AS (SELECT vendor_duns, nullif(lower(trim(vendor_name, ' ')), '') AS name, dollars_obligated FROM now WHERE vendor_duns <> ''),
pairs AS (SELECT DISTINCT vendor_duns, name FROM named WHERE name IS NOT NULL),
links AS (SELECT DISTINCT a.vendor_duns AS a, b.vendor_duns AS b FROM pairs a JOIN pairs b USING (name)),
reached AS (
    SELECT DISTINCT vendor_duns AS a, vendor_duns AS b FROM named
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b),
families AS (SELECT a AS vendor_duns, min(b) AS family FROM reached GROUP BY a),
sums AS (SELECT vendor_duns, coalesce(sum(dollars_obligated), 0) AS dollars FROM named GROUP BY ALL)
SELECT vendor_duns, family, count(*) OVER f AS family_size, dollars, sum(dollars) OVER f AS family_dollars
FROM sums JOIN families USING (vendor_duns) WINDOW f AS (PARTITION BY family)
