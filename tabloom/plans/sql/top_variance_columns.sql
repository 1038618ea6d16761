SELECT problem,
       (row_number() OVER (PARTITION BY problem ORDER BY round(var_samp(value), 12) DESC NULLS LAST, column_name))::INT
           AS variance_rank,
       column_name, var_samp(value) AS sample_variance
FROM cells GROUP BY problem, column_name QUALIFY variance_rank <= 10
