WITH modes AS (
    SELECT problem, column_name, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT problem, column_name, value, count(*) AS n FROM measure_cells WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), filled AS (
    SELECT row_id, column_name, coalesce(value, mode, 0) AS value
    FROM measure_cells LEFT JOIN modes USING (problem, column_name)
)
SELECT row_id, problem, coalesce(site, s.mode, '') AS site, coalesce(holiday, h.mode, '') AS holiday,
       numbers.* EXCLUDE (row_id)
FROM filled PIVOT (max(value) FOR column_name IN (
    'temperature_c', 'rainfall_mm', 'wind_speed_mps', 'snowfall_cm', 'event_local_flag', 'typhoon_alert_flag',
    'mobility_inflow_index', 'tourist_inflow_count', 'lodging_occupancy_ratio', 'rail_ridership',
    'temple_shrine_visits', 'onsen_visitors_count', 'beach_crowd_index', 'snow_quality_index', 'ski_resort_visitors',
    'ferry_cancel_count', 'flight_delay_count', 'special_local_index'
)) AS numbers
JOIN readings USING (row_id)
LEFT JOIN (FROM text_modes WHERE column_name = 'site') s USING (problem)
LEFT JOIN (FROM text_modes WHERE column_name = 'holiday') h USING (problem)
