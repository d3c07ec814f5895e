SELECT run_id, max(score) AS best_score,
       CASE WHEN max(score) > 8 THEN 'accurate' WHEN max(score) <= 8 THEN 'inaccurate' END AS verdict
FROM model_scores
GROUP BY run_id
