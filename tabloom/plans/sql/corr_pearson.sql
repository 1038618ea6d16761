SELECT problem, column_a, column_b, count(x) AS n_pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS coefficient
FROM cell_pairs GROUP BY ALL
