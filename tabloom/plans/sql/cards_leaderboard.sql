WITH best AS (
    SELECT problem, metric, model, count(*) AS n_cards, count(*) FILTER (passed) AS n_passed, max(merit) AS top_merit,
           arg_max(score, merit) AS best_score,
           first(entry_id ORDER BY merit DESC, saved_at DESC NULLS LAST, entry_id) AS best_entry_id
    FROM (SELECT *, if(metric IN ('logloss', 'rmse', 'mae'), -score, score) AS merit FROM cards)
    WHERE is_first AND model IS NOT NULL AND metric IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (top_merit), (rank() OVER (PARTITION BY problem, metric ORDER BY top_merit DESC))::INT AS model_rank
FROM best
