-- Global leaderboard: top 300 features of each global importance file, weighted by the model's 1/RMSE weight (0.25 without one).
WITH global_rows AS (
    SELECT * FROM @standardize_importance AS s WHERE scope = 'global'
),
ranked AS (
    SELECT *,
           CASE WHEN sum(score) OVER (PARTITION BY file_id) = 0 THEN 0.0
                ELSE score / sum(score) OVER (PARTITION BY file_id) END AS normalized_importance,
           row_number() OVER (PARTITION BY file_id ORDER BY score DESC, feature, line) AS rank
    FROM global_rows
)
SELECT r.study_id, r.model, r.feature, r.normalized_importance, r.impact_shap,
       CAST(r.rank AS INTEGER) AS rank, r.normalized_importance AS score_equal, w.weight,
       r.normalized_importance * coalesce(w.weight, 0.25) AS score_weighted
FROM ranked r
LEFT JOIN @model_weights AS w USING (study_id, model)
WHERE r.rank <= 300
