-- Per importance file: share of the file's total score and rank (score descending, then feature, then line); first 30.
WITH ranked AS (
    SELECT *,
           CASE WHEN sum(score) OVER (PARTITION BY file_id) = 0 THEN 0.0
                ELSE score / sum(score) OVER (PARTITION BY file_id) END AS normalized_importance,
           row_number() OVER (PARTITION BY file_id ORDER BY score DESC, feature, line) AS rank
    FROM @standardize_importance AS s
)
SELECT file_id, study_id, model, query, feature, normalized_importance, impact_shap,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 30
