WITH stored AS (
    SELECT problem, unnest(steps) AS step, generate_subscripts(steps, 1) AS position
    FROM (SELECT problem, json_extract(if(json_valid(steps_json), steps_json, '[]'), '$[*]') AS steps FROM recipes)
), history AS (
    SELECT problem, NULL::BIGINT AS edit_id, position, step ->> 'type' AS step_type,
           if(step_type = 'scale', step ->> 'kind', NULL) AS kind, step ->> 'strategy' AS strategy,
           json_extract_string(step, '$.columns[*]') AS column_names,
           coalesce(json_array_length(step, '$.rules'), 0) AS n_rules
    FROM stored
    UNION
    SELECT problem, edit_id, NULL, request, if(request = 'scale', kind, NULL),
           if(request = 'missing' AND n_rules = 0, coalesce(nullif(strategy, ''), 'auto'), NULL),
           if(n_rules = 0, list_filter(string_split(coalesce(column_list, ''), ','), lambda name: name != ''), []),
           n_rules
    FROM (SELECT *, if(request = 'missing', coalesce(len(rules), 0), 0) AS n_rules FROM recipe_edits)
    WHERE problem IS NOT NULL
      AND (request IN ('missing', 'onehot', 'reset') OR request = 'scale' AND kind IN ('standard', 'minmax'))
)
SELECT problem, (row_number() OVER (PARTITION BY problem ORDER BY edit_id NULLS FIRST, position))::INT AS step_no,
       step_type, kind, strategy, column_names, n_rules::INT AS n_rules, edit_id
FROM history step
WHERE (edit_id IS NULL OR step_type = 'missing' OR step_type != 'reset' AND len(column_names) > 0) AND NOT EXISTS (
    FROM history later
    WHERE later.problem = step.problem AND later.edit_id > coalesce(step.edit_id, later.edit_id - 1)
      AND (later.step_type = 'reset' OR later.step_type = step.step_type AND later.kind IS NOT DISTINCT FROM step.kind)
)
