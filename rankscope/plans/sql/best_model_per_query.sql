-- Per study and query, the model with the lowest per-query RMSE (nulls last, ties by model).
SELECT study_id, query, model, rmse
FROM (SELECT *, row_number() OVER (PARTITION BY study_id, query
                                   ORDER BY rmse ASC NULLS LAST, model) AS rn
      FROM @per_query_rmse AS pq)
WHERE rn = 1
