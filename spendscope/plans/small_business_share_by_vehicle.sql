WITH t AS (
    SELECT contract_name, CAST(year(date_signed + INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year,
           COALESCE(SUM(dollars_obligated), 0) AS total_dollars,
           COALESCE(SUM(dollars_obligated) FILTER (WHERE co_bus_size_determination_code = 'S'), 0) AS small_dollars,
           COUNT(*) FILTER (WHERE co_bus_size_determination_code IS NULL
                             OR co_bus_size_determination_code NOT IN ('S', 'O')) AS unknown_size_rows
    FROM contract_actions
    WHERE date_signed BETWEEN DATE '2011-10-01' AND DATE '2017-09-30' AND contract_name IS NOT NULL
    GROUP BY ALL
)
SELECT contract_name, fiscal_year,
       CAST(total_dollars AS DECIMAL(28, 2)) AS total_dollars,
       CAST(small_dollars AS DECIMAL(28, 2)) AS small_dollars,
       unknown_size_rows,
       CASE WHEN total_dollars <> 0 THEN CAST(small_dollars AS DOUBLE) / CAST(total_dollars AS DOUBLE) END AS small_share
FROM t
