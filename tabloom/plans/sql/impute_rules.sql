WITH carried AS (
    SELECT * REPLACE (last_value(rainfall_mm IGNORE NULLS) OVER (PARTITION BY problem ORDER BY row_id) AS rainfall_mm)
    FROM readings
), modes AS (
    SELECT problem, first(ferry_cancel_count ORDER BY n DESC, ferry_cancel_count) AS mode
    FROM (SELECT problem, ferry_cancel_count, count(ferry_cancel_count) AS n FROM readings GROUP BY ALL) GROUP BY ALL
)
SELECT row_id, problem, coalesce(holiday, 'unknown') AS holiday,
       coalesce(rainfall_mm, median(rainfall_mm) OVER dataset) AS rainfall_mm,
       coalesce(event_local_flag, 0) AS event_local_flag,
       coalesce(rail_ridership, avg(rail_ridership) OVER dataset) AS rail_ridership,
       coalesce(ferry_cancel_count, mode, 0) AS ferry_cancel_count, coalesce(beach_crowd_index, -1) AS beach_crowd_index
FROM carried JOIN modes USING (problem) WINDOW dataset AS (PARTITION BY problem)
