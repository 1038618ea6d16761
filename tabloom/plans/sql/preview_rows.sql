SELECT problem, (row_number() OVER (PARTITION BY problem ORDER BY row_id))::INT AS row_no, row_id,
       count(*) OVER (PARTITION BY problem) AS n_rows, coalesce(holiday, '') AS holiday,
       * EXCLUDE (row_id, problem, site, obs_date, holiday)
FROM readings QUALIFY row_no <= 20
