WITH areas AS (
    SELECT problem, model, sum(neg * (tp - pos / 2)) / nullif(p * n, 0) AS auc
    FROM roc_steps GROUP BY problem, model, p, n
), judged AS (
    SELECT problem, model, 'classification' AS task,
           CASE WHEN lower(metric) IN ('f1', 'f1_score') THEN 'f1'
                WHEN lower(metric) IN ('roc_auc', 'auc') AND auc IS NOT NULL THEN 'roc_auc' ELSE 'accuracy' END
                    AS chosen,
           tp + fp + fn + tn AS n_cases,
           CASE chosen WHEN 'f1' THEN if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)) WHEN 'roc_auc' THEN auc
                ELSE (tp + tn) / n_cases END AS score
    FROM confusion JOIN areas USING (problem, model) LEFT JOIN problems USING (problem)
    UNION ALL SELECT problem, model, 'regression', 'r2', n_cases, r2 FROM regression_scores
)
SELECT problem, model, task, chosen AS metric, n_cases, score,
       score >= CASE chosen WHEN 'r2' THEN 0.5 WHEN 'roc_auc' THEN 0.75 ELSE 0.7 END AS passed
FROM judged
