WITH tails AS (
    SELECT *, 1 / (1 + exp(-output)) AS score FROM saved_outputs WHERE task = 'classification' AND y IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY problem, model ORDER BY row_id DESC)
        <= greatest(1, count(*) OVER (PARTITION BY problem, model) // 5)
), curve AS (
    SELECT *, sum(pos) OVER falling AS hits, sum(neg) OVER falling AS alarms, sum(pos) OVER whole AS p,
           sum(neg) OVER whole AS n, hits * n - alarms * p AS gain
    FROM (SELECT problem, model, score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM tails GROUP BY ALL)
    WINDOW whole AS (PARTITION BY problem, model), falling AS (PARTITION BY problem, model ORDER BY score DESC)
), summary AS (
    SELECT problem, model, p, n, sum(neg * (hits - pos / 2)) / nullif(p * n, 0) AS auc,
           max({'gain': gain, 'score': score, 'hits': hits, 'alarms': alarms}) FILTER (gain > 0) AS best
    FROM curve GROUP BY problem, model, p, n
)
SELECT problem, model, (p + n)::BIGINT AS n_tail, auc, best.score AS best_threshold,
       coalesce(best.hits, 0)::BIGINT AS tp, coalesce(best.alarms, 0)::BIGINT AS fp, (p - tp)::BIGINT AS fn,
       (n - fp)::BIGINT AS tn, (tp + tn) / n_tail AS accuracy, accuracy >= 0.7 AS submitted
FROM summary
