SELECT event_id, problem_key, known.problem IS NOT NULL AS is_known, region, level, task, metric
FROM (
    SELECT DISTINCT event_id, lower(regexp_replace(problem, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS problem_key
    FROM tutorial_events
)
LEFT JOIN (
    SELECT problem, coalesce(region, 'any') AS region, coalesce(level, 1) AS level,
           coalesce(target.type, 'classification') AS task,
           coalesce(metric, if(task = 'classification', 'accuracy', 'r2')) AS metric
    FROM problems
) known ON known.problem = problem_key
