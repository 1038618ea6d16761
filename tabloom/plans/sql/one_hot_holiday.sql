WITH named AS (
    SELECT row_id, problem, 'holiday_' || if(holiday = '', '__NA__', coalesce(holiday, 'nan')) AS own FROM readings
)
SELECT row_id, problem, indicator_names, list_transform(indicator_names, lambda name: name = own) AS indicators
FROM named JOIN (SELECT problem, list_sort(list(DISTINCT own)) AS indicator_names FROM named GROUP BY ALL)
    USING (problem)
