WITH ranks AS (
    SELECT problem, column_a, column_b,
           if(x IS NULL, NULL, rank() OVER (pair ORDER BY x) + count(x) OVER (pair ORDER BY x)) AS x,
           if(y IS NULL, NULL, rank() OVER (pair ORDER BY y) + count(y) OVER (pair ORDER BY y)) AS y
    FROM cell_pairs WINDOW pair AS (PARTITION BY problem, column_a, column_b)
)
SELECT problem, column_a, column_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS coefficient
FROM ranks GROUP BY ALL
