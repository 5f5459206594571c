-- Per query and pair of its consecutive runs: products kept, entered and dropped, and the kept ones' moves.
WITH ranked AS (SELECT * FROM @rank_hits),
runs AS (
    SELECT query, run_id, lag(run_id) OVER (PARTITION BY query ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT query, run_id FROM ranked)
),
pairs AS (SELECT * FROM runs WHERE previous_run_id IS NOT NULL),
places AS (
    SELECT p.query, p.run_id, p.previous_run_id, r.productId, r.position AS now, NULL AS before
    FROM pairs p JOIN ranked r ON r.query = p.query AND r.run_id = p.run_id
    UNION ALL
    SELECT p.query, p.run_id, p.previous_run_id, r.productId, NULL, r.position
    FROM pairs p JOIN ranked r ON r.query = p.query AND r.run_id = p.previous_run_id
),
moves AS (
    SELECT query, run_id, previous_run_id, productId, max(now) AS now, max(before) AS before
    FROM places GROUP BY ALL
)
SELECT query, run_id, previous_run_id, count(now - before) AS kept,
       count(*) FILTER (WHERE before IS NULL) AS entered, count(*) FILTER (WHERE now IS NULL) AS dropped,
       avg(CASE WHEN now <> before THEN 1.0 WHEN now = before THEN 0.0 END) AS changed_share,
       avg(abs(now - before)) AS mean_move
FROM moves GROUP BY query, run_id, previous_run_id
