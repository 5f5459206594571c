-- Per distinct ranked (query, position, productId): whether a stored document holds all three, the first one, and how many kinds do.
WITH probes AS (SELECT DISTINCT query, position, productId FROM product_records),
docs AS (
    SELECT row_id, kind, json_extract_string(data, '$.query') AS q,
           TRY_CAST(json_extract_string(data, '$.position') AS DOUBLE) AS p,
           json_extract_string(data, '$.productId') AS pid
    FROM feature_history
    WHERE json_valid(data) AND json_exists(data, '$.query') AND json_exists(data, '$.position')
      AND json_exists(data, '$.productId')
),
per_key AS (
    SELECT q, p, pid, min(row_id) AS first_row_id, count(DISTINCT kind) AS kinds
    FROM docs GROUP BY q, p, pid
)
SELECT pr.query, pr.position, pr.productId, k.first_row_id IS NOT NULL AS found,
       k.first_row_id, coalesce(k.kinds, 0) AS kinds
FROM probes pr
LEFT JOIN per_key k
  ON pr.query IS NOT DISTINCT FROM k.q AND CAST(pr.position AS DOUBLE) IS NOT DISTINCT FROM k.p
 AND pr.productId IS NOT DISTINCT FROM k.pid
