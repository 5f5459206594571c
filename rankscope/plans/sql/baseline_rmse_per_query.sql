-- RMSE per query of predicting each product feature row's position by the mean position of the query's other runs.
WITH pf AS (
    SELECT query, run_id, position FROM @product_features AS p WHERE position IS NOT NULL
),
per_run AS (
    SELECT query, run_id, sum(position) AS s, count(*) AS n FROM pf GROUP BY query, run_id
),
per_query AS (SELECT query, sum(s) AS s, sum(n) AS n FROM per_run GROUP BY query),
scored AS (
    SELECT pf.query, pf.position, (q.s - r.s) / (q.n - r.n) AS predicted
    FROM pf JOIN per_run r USING (query, run_id) JOIN per_query q USING (query)
    WHERE q.n - r.n > 0
)
SELECT query, count(*) AS samples, sqrt(avg((predicted - position) ^ 2)) AS rmse
FROM scored GROUP BY query
