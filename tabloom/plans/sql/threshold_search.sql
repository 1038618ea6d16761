WITH grid AS (
    SELECT problem, model, i * 0.01::DOUBLE AS cut, count_if(y = 1 AND score >= i * 0.01::DOUBLE) AS tp,
           count_if(y = 0 AND score >= i * 0.01::DOUBLE) AS fp, count_if(y = 1) - tp AS fn, count_if(y = 0) - fp AS tn
    FROM classified, range(101) AS steps (i) GROUP BY problem, model, i
), candidates AS (
    SELECT problem, model, cut, unnest(['accuracy', 'f1', 'f0.5', 'f2']) AS metric,
           unnest([(tp + tn) / (tp + fp + fn + tn), if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)),
                   if(tp = 0, 0, 5 * tp / (5 * tp + fn + 4 * fp)),
                   if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp))]) AS value
    FROM grid
)
SELECT problem, model, metric, first(cut ORDER BY value DESC, cut) AS best_threshold, max(value) AS best_score
FROM candidates GROUP BY ALL
