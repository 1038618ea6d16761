WITH files AS (SELECT region, problem, stage, count(*) AS n, sum(strlen(content)) AS bytes FROM csv_files GROUP BY ALL)
SELECT region, problem,
       CASE WHEN raw.n IS NULL THEN 'no_raw' WHEN old.n IS NULL THEN 'copied' ELSE 'kept' END AS status,
       coalesce(raw.n, 0) AS n_raw_files, coalesce(old.n, raw.n, 0) AS n_files,
       coalesce(old.bytes, raw.bytes, 0)::BIGINT AS n_bytes,
       raw.n IS NOT NULL AND problem NOT IN (SELECT problem FROM recipes) AS recipe_created
FROM (SELECT region, problem FROM problems WHERE region != ''
    UNION SELECT region, problem FROM files WHERE stage = 'raw')
LEFT JOIN (FROM files WHERE stage = 'raw') raw USING (region, problem)
LEFT JOIN (FROM files WHERE stage = 'processed') old USING (region, problem)
