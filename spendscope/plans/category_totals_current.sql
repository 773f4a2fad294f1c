WITH current_actions AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY agency_id, piid, modification_number
            ORDER BY last_modified_ts DESC, record_id DESC) AS rn
        FROM contract_actions)
    WHERE rn = 1
)
SELECT CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, level_1_category,
       CAST(SUM(dollars_obligated) AS DECIMAL(28, 2)) AS cat_total, COUNT(*) AS "rows"
FROM current_actions
WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' AND level_1_category IS NOT NULL
GROUP BY ALL
