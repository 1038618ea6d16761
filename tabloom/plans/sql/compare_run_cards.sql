SELECT entry_id, problem, card_id, metric, score, model, task, passed, body ->> 'ts' AS ts,
       body ->> '$.params.max_depth' AS params_max_depth, extras ->> 'public_rows' AS extras_public_rows
FROM cards
WHERE is_first
