-- Pairs of queries whose product lists overlap by half or more in every run that has both.
WITH lists AS (SELECT DISTINCT run_id, query, productId FROM listing_runs),
sizes AS (SELECT run_id, query, count(*) AS n FROM lists GROUP BY run_id, query),
both_listed AS (
    SELECT a.run_id, a.query, b.query AS other_query, a.n + b.n AS n
    FROM sizes a JOIN sizes b ON a.run_id = b.run_id AND a.query < b.query
),
common AS (
    SELECT a.run_id, a.query, b.query AS other_query, count(*) AS shared
    FROM lists a JOIN lists b ON a.run_id = b.run_id AND a.productId = b.productId AND a.query < b.query
    GROUP BY ALL
),
per_run AS (
    SELECT query, other_query, coalesce(shared, 0) / (n - coalesce(shared, 0)) AS overlap
    FROM both_listed LEFT JOIN common USING (run_id, query, other_query)
)
SELECT query, other_query, count(*) AS runs, min(overlap) AS min_overlap, avg(overlap) AS mean_overlap
FROM per_run GROUP BY query, other_query HAVING min(overlap) >= 0.5
