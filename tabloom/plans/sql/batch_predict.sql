SELECT row_id, model, problem, if(task = 'regression', NULL, 1 / (1 + exp(-output))) AS score,
       if(task = 'regression', output, (output > 0)::DOUBLE) AS prediction
FROM saved_outputs
