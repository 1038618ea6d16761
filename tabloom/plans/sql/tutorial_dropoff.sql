SELECT p.problem, step_index::INT AS step_index, step.step_id AS step_id,
       count(*) FILTER (p.position >= step_index) AS n_reached, count(*) FILTER (request = 'progress') AS n_done,
       count(*) FILTER (request = 'skip') AS n_skipped, count(*) FILTER (p.position = step_index) AS n_stopped
FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1) - 1 AS step_index FROM positions) p
LEFT JOIN moves m ON m.uid = p.uid AND m.problem = p.problem AND m.position = step_index + 1
GROUP BY ALL
