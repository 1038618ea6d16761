SELECT case_id, model, problem, y, prediction, min(least(y, prediction)) OVER chart AS axis_low,
       max(greatest(y, prediction)) OVER chart AS axis_high
FROM regressed WINDOW chart AS (PARTITION BY problem, model)
