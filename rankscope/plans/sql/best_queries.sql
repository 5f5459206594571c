-- The ten queries with the lowest per-query RMSE per study and model.
SELECT study_id, model, CAST(rn AS INTEGER) AS rank, query, rmse
FROM (SELECT *, row_number() OVER (PARTITION BY study_id, model ORDER BY rmse, query) AS rn
      FROM @per_query_rmse AS pq WHERE rmse IS NOT NULL)
WHERE rn <= 10
