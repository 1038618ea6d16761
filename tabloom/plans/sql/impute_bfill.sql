SELECT row_id, problem,
       last_value(COLUMNS(* EXCLUDE (row_id, problem, site, obs_date, y)) IGNORE NULLS)
           OVER (PARTITION BY problem ORDER BY row_id DESC)
FROM readings
