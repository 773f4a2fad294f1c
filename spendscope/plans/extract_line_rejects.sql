WITH data AS (
    SELECT file_name, line_number, line,
           regexp_replace(line, '\r$', '') AS text
    FROM extract_lines
    WHERE line_number > 1
),
fields AS (
    SELECT file_name, line_number, line, text, string_split(text, chr(9)) AS f
    FROM data WHERE text <> ''
),
r AS (
    SELECT file_name, line_number, line,
           CASE
             WHEN starts_with(text, '#') THEN 'comment'
             WHEN len(f) <> 13 THEN 'field_count'
             WHEN len(list_filter(f, lambda x: starts_with(x, '"'))) > 0 THEN 'stray_quote'
             WHEN f[1] NOT IN ('', 'NA') AND NOT (regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
             WHEN f[2] NOT IN ('', 'NA') AND NOT regexp_full_match(f[2], '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_amount'
           END AS reason
    FROM fields
)
SELECT file_name, line_number, reason, line FROM r WHERE reason IS NOT NULL
