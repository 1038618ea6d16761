SELECT case_id, count(prediction) AS n_members, avg(prediction) AS prediction
FROM outputs WHERE task = 'regression' GROUP BY case_id
