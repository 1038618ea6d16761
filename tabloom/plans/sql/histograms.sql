WITH spans AS (
    SELECT problem, column_name, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
           max(value) + margin AS high
    FROM cells WHERE value IS NOT NULL GROUP BY problem, column_name
), bins AS (
    SELECT problem, column_name, i::INT AS bin_no, low + i * ((high - low) / 30) AS bin_low,
           if(i = 29, high, low + (i + 1) * ((high - low) / 30)) AS bin_high
    FROM spans, range(30) AS numbers (i)
)
SELECT bins.*, count(*) FILTER (value >= bin_low AND (value < bin_high OR bin_no = 29)) AS n_values
FROM bins JOIN cells USING (problem, column_name) GROUP BY ALL
