WITH sorted AS (
    SELECT problem, list(wind_speed_mps ORDER BY wind_speed_mps) AS scores, count(*) - 1 AS last,
           quantile_cont(wind_speed_mps, 0.5) AS threshold_50, quantile_cont(wind_speed_mps, 0.6) AS threshold_60
    FROM readings WHERE wind_speed_mps IS NOT NULL GROUP BY problem
), cuts AS (
    SELECT * EXCLUDE (scores), scores[(last + 1) // 2 + 1] AS reaches_50, scores[(3 * last + 4) // 5 + 1] AS reaches_60
    FROM sorted
)
SELECT row_id, problem, threshold_50, (wind_speed_mps >= reaches_50)::INT AS label_50,
       threshold_60, (wind_speed_mps >= reaches_60)::INT AS label_60
FROM readings LEFT JOIN cuts USING (problem)
