SELECT row_id,
       CASE WHEN isodow(obs_date) >= 6 THEN 1 WHEN month(obs_date) IN (1, 5, 8, 12) THEN 0.5
            WHEN obs_date IS NOT NULL THEN 0 END::DOUBLE AS holiday_ratio,
       CASE WHEN holiday_ratio >= 0.5 THEN 'holiday' WHEN holiday_ratio < 0.5 THEN 'weekday' END AS day_label,
       month(obs_date) IN (12, 1, 2, 3) AS is_winter,
       storm_weight * (month(obs_date) IN (8, 9))::INT AS storm_level,
       if(storm_weight IS NULL OR obs_date IS NULL, NULL, [month(obs_date), day(obs_date)]
           BETWEEN [rainy_from_month, rainy_from_day] AND [rainy_to_month, rainy_to_day]) AS is_rainy_season,
       temp_bias + temp_amp * sin(2 * pi() * (dayofyear(obs_date) / 365.25 + temp_phase)) AS seasonal_temp
FROM readings LEFT JOIN problems USING (problem) LEFT JOIN climate_zones USING (region)
