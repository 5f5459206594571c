-- Ranked products of each run with no product response whose outcome is ok or empty.
SELECT DISTINCT run_id, productId FROM @rank_hits AS ranked
EXCEPT
SELECT run_id, request_key AS productId
FROM @resolved_requests AS rr
WHERE kind = 'product' AND outcome IN ('ok', 'empty')
