WITH points AS (
    SELECT row_id, problem, y, is_holdout,
           coalesce(temperature_c, avg(temperature_c) FILTER (NOT is_holdout) OVER dataset, 0) AS a,
           coalesce(rainfall_mm, avg(rainfall_mm) FILTER (NOT is_holdout) OVER dataset, 0) AS b,
           coalesce(wind_speed_mps, avg(wind_speed_mps) FILTER (NOT is_holdout) OVER dataset, 0) AS c,
           coalesce(snowfall_cm, avg(snowfall_cm) FILTER (NOT is_holdout) OVER dataset, 0) AS d
    FROM labelled WHERE NOT is_regression WINDOW dataset AS (PARTITION BY problem)
), nearest AS (
    SELECT q.row_id, problem, q.y, list_avg(min_by(t.y, (
        round((q.a - t.a) ** 2 + (q.b - t.b) ** 2 + (q.c - t.c) ** 2 + (q.d - t.d) ** 2, 6), t.row_id), 5)) AS mean
    FROM (FROM points WHERE is_holdout) q LEFT JOIN (FROM points WHERE NOT is_holdout) t USING (problem) GROUP BY ALL
)
SELECT row_id, problem, y, mean AS score, (mean >= 0.5)::INT AS prediction FROM nearest
