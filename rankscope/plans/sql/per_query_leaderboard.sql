-- Feature consensus of every model weighted by the model's 1/RMSE weight (0.25 without one).
SELECT c.study_id, c.model, c.feature, c.score_equal, w.weight,
       c.score_equal * coalesce(w.weight, 0.25) AS score_weighted, c.presence_rate, c.mean_rank
FROM @feature_consensus AS c
LEFT JOIN @model_weights AS w USING (study_id, model)
