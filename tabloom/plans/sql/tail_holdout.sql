SELECT row_id, problem, row_no, row_no > n - greatest(1, n // 5) AS is_holdout
FROM (
    SELECT *, row_number() OVER (PARTITION BY problem ORDER BY row_id)
        AS row_no, count(*) OVER (PARTITION BY problem) AS n
    FROM observations
)
