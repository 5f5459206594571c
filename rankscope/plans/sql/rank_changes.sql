-- Position movement of each (query, productId) between consecutive runs ranking it.
WITH per_run AS (
    SELECT query, productId, run_id, min(position) AS position
    FROM product_records GROUP BY query, productId, run_id
),
paired AS (
    SELECT query, productId, run_id, position,
           lag(run_id) OVER w AS previous_run_id,
           lag(position) OVER w AS previous_position
    FROM per_run
    WINDOW w AS (PARTITION BY query, productId ORDER BY run_id)
)
SELECT query, productId, run_id, previous_run_id, position, previous_position,
       previous_position - position AS change
FROM paired WHERE previous_run_id IS NOT NULL
