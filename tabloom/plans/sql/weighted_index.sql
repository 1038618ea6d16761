WITH inputs AS (
    SELECT *, (temperature_c - 5) / 25 AS t, rainfall_mm / 45 AS rain, wind_speed_mps / 16 AS wind,
           coalesce(list_filter(['urban', 'snow', 'beach_risk', 'beach_demand', 'tourism'],
                                lambda name: list_contains(target_groups, name))[1], 'default') AS preset
    FROM (
        SELECT row_id, problem, (holiday IS NOT DISTINCT FROM 'holiday')::DOUBLE AS hol,
               coalesce(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$'), 0)
        FROM readings
    ) LEFT JOIN problems USING (problem)
)
SELECT row_id, preset, least(1, greatest(0, CASE preset
    WHEN 'urban' THEN .45 * rail_ridership + .25 * mobility_inflow_index + .15 * hol + .05 * event_local_flag
        - .1 * rain
    WHEN 'snow' THEN .45 * (snowfall_cm / 35) + .25 * wind + .15 * least(1, greatest(0, 1 - t))
        + .05 * typhoon_alert_flag - .05 * rain
    WHEN 'beach_risk' THEN .45 * wind + .25 * typhoon_alert_flag + .2 * rain - .1 * t
    WHEN 'beach_demand' THEN .4 * least(1, greatest(0, t)) - .2 * wind - .15 * rain + .2 * hol + .1 * rail_ridership
    WHEN 'tourism' THEN .35 * hol + .2 * event_local_flag + .2 * tourist_inflow_count + .1 * lodging_occupancy_ratio
        + .05 * least(1, greatest(0, t)) - .1 * rain
    ELSE .35 * flight_delay_count + .25 * ferry_cancel_count + .2 * wind + .1 * rain + .1 * typhoon_alert_flag
END)) AS index_value, round_even(index_value * 1000, 0) / 1000 AS rounded_value
FROM inputs
