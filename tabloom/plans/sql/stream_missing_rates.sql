SELECT problem, date_trunc('month', obs_date)::DATE AS month_start, column_name, count(*) AS n_rows,
       count(*) FILTER (missing) AS na_count, 100 * avg(missing::INT) AS missing_pct
FROM (
    SELECT problem, obs_date, column_name, value IS NULL AS missing FROM cells
    UNION ALL SELECT problem, obs_date, 'holiday', holiday IS NULL FROM readings
)
WHERE obs_date IS NOT NULL GROUP BY ALL
