WITH scaled AS (
    SELECT row_id, problem, column_name,
           if(min(value) OVER own = max(value) OVER own, value - value,
              (value - min(value) OVER own) / (max(value) OVER own - min(value) OVER own)) AS value
    FROM measure_cells WINDOW own AS (PARTITION BY problem, column_name)
)
FROM scaled PIVOT (max(value) FOR column_name IN (
    'temperature_c', 'rainfall_mm', 'wind_speed_mps', 'snowfall_cm', 'event_local_flag', 'typhoon_alert_flag',
    'mobility_inflow_index', 'tourist_inflow_count', 'lodging_occupancy_ratio', 'rail_ridership',
    'temple_shrine_visits', 'onsen_visitors_count', 'beach_crowd_index', 'snow_quality_index', 'ski_resort_visitors',
    'ferry_cancel_count', 'flight_delay_count', 'special_local_index'
))
