WITH candidates AS (
    SELECT problem, coalesce(region, 'any') AS region, coalesce(level, 1) AS level,
           coalesce(target.type, 'classification') AS task, ['holiday'] || measures AS known,
           coalesce(preferred_features, []) || known AS wanted
    FROM problems, measure_names
), chosen AS (
    SELECT * EXCLUDE (known, wanted),
           list_filter(wanted, lambda name, i: list_contains(known, name) AND list_position(wanted, name) = i)
               [:if(level BETWEEN 1 AND 9, [3, 5, 7, 9, 12, 14, 16, 18, 20][level], 20)] AS features
    FROM candidates
), gaps AS (
    SELECT problem, column_name, count(*) AS n, count(*) - count(value) AS empty FROM measure_cells GROUP BY ALL
    UNION ALL SELECT problem, 'holiday', count(*), count(*) - count(nullif(holiday, '')) FROM readings GROUP BY ALL
)
SELECT chosen.*, max(n) AS n_rows, (sum(empty) FILTER (list_contains(features, column_name)))::BIGINT AS n_empty
FROM chosen JOIN gaps USING (problem) GROUP BY ALL
