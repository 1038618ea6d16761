SELECT case_id, count(score) AS n_scores, avg(score) AS soft_score, (round(avg(score), 9) >= 0.5)::INT AS soft_label,
       count(*) FILTER (prediction IN (0, 1)) AS n_votes,
       (avg(prediction) FILTER (prediction IN (0, 1)) > 0.5)::INT AS hard_label
FROM scored GROUP BY case_id
