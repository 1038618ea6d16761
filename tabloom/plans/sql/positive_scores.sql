SELECT case_id, model, problem, y, score FROM scored
