SELECT problem, model, entry_id, saved_ts, metric, score, passed
FROM cards WHERE model IS NOT NULL AND saved_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY problem, model ORDER BY saved_ts DESC, entry_id) = 1
