WITH summary AS (
    SELECT problem, model, p, n, sum(neg * (tp - pos / 2)) / nullif(p * n, 0) AS auc,
           max({'gain': tp * n - fp * p, 'score': score, 'tp': tp, 'fp': fp}) FILTER (tp * n > fp * p) AS best
    FROM roc_steps GROUP BY problem, model, p, n
)
SELECT problem, model, p::BIGINT AS n_positive, n::BIGINT AS n_negative, auc, best.score AS best_threshold,
       if(auc IS NULL, NULL, coalesce(best.tp, 0) / p) AS tpr, if(auc IS NULL, NULL, coalesce(best.fp, 0) / n) AS fpr,
       (tpr * p + (1 - fpr) * n) / (p + n) AS accuracy
FROM summary
