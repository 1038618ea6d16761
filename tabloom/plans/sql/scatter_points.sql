SELECT row_id, problem, wind_speed_mps AS x_value, ferry_cancel_count AS y_value
FROM readings WHERE x_value IS NOT NULL AND y_value IS NOT NULL
