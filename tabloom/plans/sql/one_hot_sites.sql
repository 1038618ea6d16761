WITH named AS (
    SELECT row_id, 'site_' || if(site = '', '__NA__', coalesce(site, 'nan')) AS name,
           row_number() OVER (ORDER BY row_id DESC) <= greatest(1, count(*) OVER () // 5) AS is_holdout
    FROM readings
), vocabulary AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS hot_index FROM named WHERE NOT is_holdout GROUP BY name
)
SELECT row_id, is_holdout, (SELECT count(*) FROM vocabulary) AS n_indicators, hot_index
FROM named LEFT JOIN vocabulary USING (name)
