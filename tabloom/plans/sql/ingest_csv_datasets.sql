WITH texts AS (
    SELECT path, line_no, region, problem,
           fields[list_position(header, 'date')] AS date, fields[list_position(header, 'holiday')] AS holiday,
           fields[list_position(header, 'temperature_c')] AS temperature_c,
           fields[list_position(header, 'rainfall_mm')] AS rainfall_mm,
           fields[list_position(header, 'wind_speed_mps')] AS wind_speed_mps,
           fields[list_position(header, 'snowfall_cm')] AS snowfall_cm,
           fields[list_position(header, 'event_local_flag')] AS event_local_flag,
           fields[list_position(header, 'typhoon_alert_flag')] AS typhoon_alert_flag,
           fields[list_position(header, 'mobility_inflow_index')] AS mobility_inflow_index,
           fields[list_position(header, 'tourist_inflow_count')] AS tourist_inflow_count,
           fields[list_position(header, 'lodging_occupancy_ratio')] AS lodging_occupancy_ratio,
           fields[list_position(header, 'rail_ridership')] AS rail_ridership,
           fields[list_position(header, 'temple_shrine_visits')] AS temple_shrine_visits,
           fields[list_position(header, 'onsen_visitors_count')] AS onsen_visitors_count,
           fields[list_position(header, 'beach_crowd_index')] AS beach_crowd_index,
           fields[list_position(header, 'snow_quality_index')] AS snow_quality_index,
           fields[list_position(header, 'ski_resort_visitors')] AS ski_resort_visitors,
           fields[list_position(header, 'ferry_cancel_count')] AS ferry_cancel_count,
           fields[list_position(header, 'flight_delay_count')] AS flight_delay_count,
           fields[list_position(header, 'special_local_index')] AS special_local_index,
           fields[list_position(header, 'y')] AS y
    FROM upload_records
)
SELECT path, line_no, region, problem,
       try_strptime(regexp_extract(date, '^(\d{4}.\d\d.\d\d)( |$)', 1), ['%Y-%m-%d', '%Y/%m/%d'])::DATE AS obs_date,
       if(holiday IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, holiday) AS holiday,
       try_cast(regexp_extract(COLUMNS(* EXCLUDE (path, line_no, region, problem, date, holiday)),
                               '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE)
FROM texts
