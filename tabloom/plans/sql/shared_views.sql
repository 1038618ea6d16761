-- Views that several statements share. Those that a statement does not use cost nothing.
WITH RECURSIVE
measure_names AS (
    SELECT [
        'temperature_c', 'rainfall_mm', 'wind_speed_mps', 'snowfall_cm', 'event_local_flag', 'typhoon_alert_flag',
        'mobility_inflow_index', 'tourist_inflow_count', 'lodging_occupancy_ratio', 'rail_ridership',
        'temple_shrine_visits', 'onsen_visitors_count', 'beach_crowd_index', 'snow_quality_index',
        'ski_resort_visitors', 'ferry_cancel_count', 'flight_delay_count', 'special_local_index'
    ] AS measures
),
-- The observations with NaN as null.
readings AS (
    SELECT row_id, problem, site, obs_date, holiday,
           if(isnan(COLUMNS(* EXCLUDE (row_id, problem, site, obs_date, holiday))), NULL,
              COLUMNS(* EXCLUDE (row_id, problem, site, obs_date, holiday))::DOUBLE)
    FROM observations
),
-- One row per observation and numeric column.
cells AS (
    SELECT row_id, problem, obs_date, column_name, value
    FROM readings UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        temperature_c, rainfall_mm, wind_speed_mps, snowfall_cm, event_local_flag, typhoon_alert_flag,
        mobility_inflow_index, tourist_inflow_count, lodging_occupancy_ratio, rail_ridership, temple_shrine_visits,
        onsen_visitors_count, beach_crowd_index, snow_quality_index, ski_resort_visitors, ferry_cancel_count,
        flight_delay_count, special_local_index, y
    ))
),
measure_cells AS (SELECT * FROM cells WHERE column_name != 'y'),
text_cells AS (
    SELECT row_id, problem, obs_date, unnest(['site', 'holiday']) AS column_name, unnest([site, holiday]) AS value
    FROM readings
),
text_modes AS (
    SELECT problem, column_name, first(value ORDER BY n DESC, value) AS mode
    FROM (SELECT problem, column_name, value, count(*) AS n FROM text_cells WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
-- Two columns of one observation; both values are null unless both are present.
cell_pairs AS (
    SELECT a.problem, a.column_name AS column_a, b.column_name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (row_id)
),
labelled AS (
    SELECT readings.*, target.type IS NOT DISTINCT FROM 'regression' AS is_regression,
           row_number() OVER (PARTITION BY problem ORDER BY row_id DESC)
               <= greatest(1, count(*) OVER (PARTITION BY problem) // 5) AS is_holdout
    FROM readings LEFT JOIN problems USING (problem)
    WHERE if(target.type = 'regression', y IS NOT NULL, y IN (0, 1))
),
saved_outputs AS (
    SELECT r.row_id, r.problem, model, task, y,
           intercept + coalesce(sum(term.weight * CASE
               WHEN c.row_id IS NOT NULL THEN coalesce(c.value, term.fill, 0)
               WHEN term.feature = 'holiday_' || holiday THEN 1 ELSE 0 END ORDER BY term.feature), 0) AS output
    FROM readings r
    JOIN (SELECT *, unnest(if(len(terms) = 0, [NULL], terms)) AS term FROM saved_models) USING (problem)
    LEFT JOIN measure_cells c ON c.row_id = r.row_id AND c.column_name = term.feature
    GROUP BY r.row_id, r.problem, model, task, y, intercept
),
outputs AS (
    SELECT DISTINCT case_id, model, problem, task, scored_at,
           if(isnan(COLUMNS('^(y|probability|margin|prediction)$')), NULL,
              COLUMNS('^(y|probability|margin|prediction)$'))
    FROM model_outputs
),
regressed AS (SELECT * FROM outputs WHERE task = 'regression' AND y IS NOT NULL AND prediction IS NOT NULL),
regression_scores AS (
    SELECT problem, model, count(*) AS n_cases,
           if(min(y) = max(y), bool_and(prediction = y)::DOUBLE, 1 - avg((prediction - y) ** 2) / var_pop(y)) AS r2,
           avg(abs(prediction - y)) AS mae, sqrt(avg((prediction - y) ** 2)) AS rmse
    FROM regressed GROUP BY ALL
),
scored AS (
    SELECT *, coalesce(probability, 1 / (1 + exp(-margin)), prediction) AS score
    FROM outputs WHERE task = 'classification'
),
classified AS (SELECT * FROM scored WHERE score IS NOT NULL AND y IN (0, 1)),
daily_confusion AS (
    SELECT problem, model, scored_at::DATE AS scored_on,
           count(*) FILTER (y = 1 AND score >= 0.5) AS tp, count(*) FILTER (y = 0 AND score >= 0.5) AS fp,
           count(*) FILTER (y = 1 AND score < 0.5) AS fn, count(*) FILTER (y = 0 AND score < 0.5) AS tn
    FROM classified GROUP BY ALL
),
confusion AS (SELECT problem, model, sum(COLUMNS('^[tf][pn]$'))::BIGINT FROM daily_confusion GROUP BY ALL),
roc_steps AS (
    SELECT *, sum(pos) OVER falling AS tp, sum(neg) OVER falling AS fp, sum(pos) OVER whole
        AS p, sum(neg) OVER whole AS n
    FROM (SELECT problem, model, score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM classified GROUP BY ALL)
    WINDOW whole AS (PARTITION BY problem, model), falling AS (PARTITION BY problem, model ORDER BY score DESC)
),
upload_lines AS (
    SELECT * EXCLUDE (content),
           list_filter(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM csv_files
),
upload_records AS (
    SELECT * FROM (
        SELECT path, region, problem, parsed[1] AS header, unnest(parsed[2:]) AS fields,
               generate_subscripts(parsed[2:], 1) AS line_no
        FROM (
            SELECT *, list_transform(lines, lambda line: list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))) AS parsed
            FROM upload_lines WHERE stage = 'raw'
        )
    ) WHERE len(fields) <= len(header)
),
cards AS (
    SELECT entry_id, problem, body, body ->> 'id' AS card_id, body ->> 'region' AS region, body ->> 'model' AS model,
           body ->> 'task' AS task, body ->> 'metric' AS metric, (body ->> 'score')::DOUBLE AS score,
           (body ->> 'passed')::BOOLEAN AS passed, coalesce(body ->> 'extras', body ->> 'extra') AS extras,
           coalesce(body ->> 'ts', body ->> 'created_at')::DOUBLE AS saved_at, floor(saved_at)::BIGINT AS saved_ts,
           entry_id = min(entry_id) OVER (PARTITION BY problem, body) AS is_first
    FROM (SELECT entry_id, problem, if(json_valid(card), card, NULL) AS body FROM run_cards)
    WHERE json_type(body) = 'OBJECT'
),
flows AS (
    SELECT problem, flow_id, steps FROM problems p
    JOIN tutorial_flows f ON f.level = coalesce(p.level, 1) AND f.task = coalesce(p.target.type, 'classification')
),
requests AS (
    SELECT DISTINCT event_id, coalesce(nullif(uid, ''), 'anonymous') AS uid, problem, request, event_name
    FROM tutorial_events SEMI JOIN flows USING (problem)
),
-- Each position that a user has reached since their last reset, and the request that led there.
moves AS (
    SELECT uid, problem, 0 AS position, max(event_id) FILTER (request = 'reset') AS since, 'reset' AS request
    FROM requests GROUP BY uid, problem
    UNION ALL
    SELECT m.uid, m.problem, m.position + 1, min(r.event_id), arg_min(r.request, r.event_id)
    FROM (SELECT *, steps[position + 1].expects AS expects FROM moves JOIN flows USING (problem)) m
    JOIN requests r USING (uid, problem)
    WHERE position < len(steps) AND (since IS NULL OR event_id > since)
        AND (r.request = 'skip' OR r.request = 'progress'
        AND if(starts_with(expects, 'select_model:'),
               starts_with(event_name, 'select_model:')
                   AND list_contains(string_split(expects[14:], '|'), event_name[14:]),
               event_name = expects))
    GROUP BY m.uid, m.problem, m.position
),
positions AS (
    SELECT *, position = len(steps) AS completed
    FROM (SELECT uid, problem, max(position) AS position FROM moves GROUP BY ALL) JOIN flows USING (problem)
)
