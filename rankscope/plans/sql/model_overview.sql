-- Per study and model: mean and median per-query RMSE, queries, wins and global RMSE.
WITH stats AS (
    SELECT study_id, model, avg(rmse) AS avg_rmse, median(rmse) AS median_rmse,
           count(DISTINCT query) AS queries
    FROM @per_query_rmse AS pq GROUP BY study_id, model
),
wins AS (
    SELECT study_id, model, count(*) AS wins FROM @best_model_per_query AS b
    GROUP BY study_id, model
)
SELECT s.study_id, s.model, s.avg_rmse, s.median_rmse, s.queries,
       coalesce(w.wins, 0) AS wins, g.rmse AS global_rmse
FROM stats s
LEFT JOIN wins w USING (study_id, model)
LEFT JOIN @model_weights AS g USING (study_id, model)
