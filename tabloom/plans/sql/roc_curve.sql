WITH corners AS (
    SELECT problem, model, score AS threshold, fp / n AS fpr, tp / p AS tpr FROM roc_steps WHERE p > 0 AND n > 0
    WINDOW falling AS (PARTITION BY problem, model ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR lead([pos, neg]) OVER falling IS DISTINCT FROM [pos, neg]
)
SELECT problem, model, row_number() OVER (PARTITION BY problem, model ORDER BY threshold DESC NULLS FIRST) - 1
    AS point_no,
       threshold, fpr, tpr
FROM (FROM corners UNION SELECT problem, model, NULL, 0, 0 FROM corners)
