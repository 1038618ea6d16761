WITH known AS (
    SELECT *, row_number() OVER (PARTITION BY problem, column_name ORDER BY row_id) % 20 = 0 AS hidden,
           if(hidden, NULL, value) AS seen
    FROM measure_cells WHERE value IS NOT NULL
), modes AS (
    SELECT problem, column_name, first(seen ORDER BY n DESC, seen) AS mode
    FROM (SELECT problem, column_name, seen, count(seen) AS n FROM known GROUP BY ALL) GROUP BY ALL
), estimates AS (
    SELECT problem, column_name, value, [
        avg(seen) OVER own, median(seen) OVER own, mode, last_value(seen IGNORE NULLS) OVER (own ORDER BY row_id),
        last_value(seen IGNORE NULLS) OVER (own ORDER BY row_id DESC)] AS guesses
    FROM known JOIN modes USING (problem, column_name) WINDOW own AS (PARTITION BY problem, column_name) QUALIFY hidden
)
SELECT problem, column_name, strategy, count(*) AS n_hidden, count(miss) AS n_filled, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT *, unnest(['mean', 'median', 'mode', 'ffill', 'bfill']) AS strategy, unnest(guesses) - value AS miss
    FROM estimates
) GROUP BY ALL
