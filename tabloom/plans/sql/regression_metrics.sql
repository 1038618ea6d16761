SELECT problem, model, n_cases, r2, mae, rmse FROM regression_scores
