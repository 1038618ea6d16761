WITH inputs AS (
    SELECT *, least(1, greatest(0, (temperature_c - 10) / 20)) AS warm, rainfall_mm / 45 AS rain,
           list_intersect(coalesce(tags, []), ['peak', 'noodle', 'dune', 'volcano']) AS traits
    FROM (
        SELECT row_id, problem, (holiday IS NOT DISTINCT FROM 'holiday')::DOUBLE AS hol,
               coalesce(COLUMNS('_(c|mm|mps|cm|flag|index|count|ratio|ridership|visits|visitors)$'), 0)
        FROM readings
    ) LEFT JOIN problems USING (problem)
)
SELECT row_id, len(traits)::INT AS n_terms, coalesce(list_sum([CASE trait
    WHEN 'peak' THEN least(1, greatest(0, .4 * warm - .2 * rain + .2 * hol))
    WHEN 'noodle' THEN .5 * hol
    WHEN 'dune' THEN least(1, greatest(0, .4 * warm - .2 * rain))
    ELSE least(1, greatest(0, .4 * typhoon_alert_flag + .2 * wind_speed_mps / 16))
END FOR trait IN traits]), 0) AS local_index
FROM inputs
