WITH counts AS (
    SELECT problem, column_name, 'number' AS dtype, count(*) AS n_rows, count(*) - count(value) AS na_count,
           count(DISTINCT value) AS n_unique
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT problem, column_name, 'category', count(*), count(*) - count(value), count(DISTINCT value)
    FROM text_cells GROUP BY ALL
)
SELECT *, 100 * na_count / n_rows AS missing_pct,
       (row_number() OVER (PARTITION BY problem ORDER BY na_count DESC, column_name))::INT AS missing_rank
FROM counts
