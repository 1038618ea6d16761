WITH points AS (
    SELECT row_id, problem, y, is_holdout,
           coalesce(mobility_inflow_index, avg(mobility_inflow_index) FILTER (NOT is_holdout) OVER dataset, 0) AS a,
           coalesce(tourist_inflow_count, avg(tourist_inflow_count) FILTER (NOT is_holdout) OVER dataset, 0) AS b,
           coalesce(lodging_occupancy_ratio, avg(lodging_occupancy_ratio) FILTER (NOT is_holdout) OVER dataset, 0) AS c,
           coalesce(rail_ridership, avg(rail_ridership) FILTER (NOT is_holdout) OVER dataset, 0) AS d
    FROM labelled WHERE is_regression WINDOW dataset AS (PARTITION BY problem)
), nearest AS (
    SELECT q.row_id, problem, q.y, list_avg(min_by(t.y, (
        round((q.a - t.a) ** 2 + (q.b - t.b) ** 2 + (q.c - t.c) ** 2 + (q.d - t.d) ** 2, 10), t.row_id), 5)) AS mean
    FROM (FROM points WHERE is_holdout) q LEFT JOIN (FROM points WHERE NOT is_holdout) t USING (problem) GROUP BY ALL
)
SELECT row_id, problem, y, mean AS prediction FROM nearest
