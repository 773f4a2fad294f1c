WITH data AS (
    SELECT file_name, line_number, line,
           regexp_replace(line, '\r$', '') AS text
    FROM extract_lines
    WHERE line_number > 1
),
fields AS (
    SELECT file_name, line_number, line, text, string_split(text, chr(9)) AS f
    FROM data WHERE text <> ''
)
SELECT file_name, line_number,
       CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS date_signed,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(f[2] AS DECIMAL(18, 2)) END AS dollars_obligated,
       CASE WHEN f[3] IN ('', 'NA') THEN NULL ELSE f[3] END AS product_or_service_code,
       CASE WHEN f[4] IN ('', 'NA') THEN NULL ELSE f[4] END AS naics_code,
       CASE WHEN f[5] IN ('', 'NA') THEN NULL ELSE f[5] END AS co_bus_size_determination_code,
       CASE WHEN f[6] IN ('', 'NA') THEN NULL ELSE f[6] END AS women_owned_flag,
       CASE WHEN f[7] IN ('', 'NA') THEN NULL ELSE f[7] END AS veteran_owned_flag,
       CASE WHEN f[8] IN ('', 'NA') THEN NULL ELSE f[8] END AS eight_a_flag,
       CASE WHEN f[9] IN ('', 'NA') THEN NULL ELSE f[9] END AS contract_name,
       CASE WHEN f[10] IN ('', 'NA') THEN NULL ELSE f[10] END AS official_bic_contract,
       CASE WHEN f[11] IN ('', 'NA') THEN NULL ELSE f[11] END AS reference_piid,
       CASE WHEN f[12] IN ('', 'NA') THEN NULL ELSE f[12] END AS level_1_category,
       CASE WHEN f[13] IN ('', 'NA') THEN NULL ELSE f[13] END AS managing_agency
FROM fields
