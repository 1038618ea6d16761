SELECT problem, column_name,
       (row_number() OVER (PARTITION BY problem, column_name ORDER BY count(*) DESC, value NULLS LAST))::INT
           AS value_rank,
       value AS category, count(*) AS n_rows
FROM text_cells GROUP BY problem, column_name, value QUALIFY value_rank <= 20
