SELECT uid, problem, step_index::INT AS step_index, step.step_id AS step_id,
       CASE WHEN step_index < position THEN 'done' WHEN step_index = position THEN 'current' ELSE 'pending' END
           AS status,
       completed
FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1) - 1 AS step_index FROM positions)
