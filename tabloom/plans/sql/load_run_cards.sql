SELECT entry_id, problem, card_id, saved_ts, region, model, task, metric, score, passed,
       json_extract_string(body, '$.features[*]') AS features,
       if(json_type(body, '$.pipeline') = 'ARRAY', json_array_length(body, '$.pipeline'), NULL)::INT AS n_steps,
       (extras ->> 'public_rows')::BIGINT AS public_rows,
       row_number() OVER (PARTITION BY problem ORDER BY saved_ts DESC NULLS LAST, entry_id) AS list_no
FROM cards WHERE is_first
