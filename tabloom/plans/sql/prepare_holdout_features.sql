WITH marked AS (
    SELECT row_id, problem, nullif(holiday, '') AS holiday,
           row_number() OVER (PARTITION BY problem ORDER BY row_id DESC)
               <= greatest(1, count(*) OVER (PARTITION BY problem) // 5) AS is_holdout
    FROM readings
), vocabulary AS (
    SELECT problem, holiday, count(*) AS n, row_number() OVER (PARTITION BY problem ORDER BY holiday) - 1 AS position
    FROM marked WHERE NOT is_holdout AND holiday IS NOT NULL GROUP BY problem, holiday
), filled AS (
    SELECT row_id, problem, column_name,
           coalesce(value, median(value) FILTER (NOT is_holdout) OVER (PARTITION BY problem, column_name)) AS x,
           if(is_holdout, NULL, x) AS seen
    FROM measure_cells JOIN marked USING (row_id, problem)
), scaled AS (
    SELECT row_id, column_name,
           coalesce(if(min(seen) OVER own = max(seen) OVER own, x - min(seen) OVER own,
                       (x - avg(seen) OVER own) / stddev_pop(seen) OVER own), 0) AS value
    FROM filled WINDOW own AS (PARTITION BY problem, column_name)
)
SELECT row_id, marked.problem, is_holdout, position::INT AS holiday_index, numbers.* EXCLUDE (row_id)
FROM scaled PIVOT (max(value) FOR column_name IN (
    'temperature_c', 'rainfall_mm', 'wind_speed_mps', 'snowfall_cm', 'event_local_flag', 'typhoon_alert_flag',
    'mobility_inflow_index', 'tourist_inflow_count', 'lodging_occupancy_ratio', 'rail_ridership',
    'temple_shrine_visits', 'onsen_visitors_count', 'beach_crowd_index', 'snow_quality_index', 'ski_resort_visitors',
    'ferry_cancel_count', 'flight_delay_count', 'special_local_index'
)) AS numbers
JOIN marked USING (row_id)
LEFT JOIN (SELECT problem, first(holiday ORDER BY n DESC, holiday) AS mode FROM vocabulary GROUP BY ALL) USING (problem)
LEFT JOIN vocabulary v ON v.problem = marked.problem AND v.holiday = coalesce(marked.holiday, mode)
