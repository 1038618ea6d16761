WITH fields AS (
    SELECT problem, unnest(header) AS column_name, unnest(fields) AS field FROM upload_records
    UNION ALL SELECT problem, unnest(string_split(lines[1], ',')), NULL FROM upload_lines WHERE stage = 'raw'
)
SELECT problem, column_name, n_rows,
       n_rows - count(*) FILTER (field NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None')) AS n_missing,
       count(*) FILTER (regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) AS n_numeric,
       if(n_missing + n_numeric = n_rows OR n_numeric * 10 >= n_rows * 9, 'numeric', 'categorical') AS kind
FROM fields JOIN (SELECT problem, count(*) AS n_rows FROM upload_records GROUP BY ALL) USING (problem)
WHERE column_name NOT IN ('date', 'y')
GROUP BY problem, column_name, n_rows
