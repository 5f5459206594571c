-- Every ranked hit with the page-1 product body of its run (null unless the outcome is ok) and an empty flag.
WITH bodies AS (
    SELECT run_id, request_key AS productId, outcome, body
    FROM @resolved_requests AS rr
    WHERE kind = 'product' AND page = 1
)
SELECT r.run_id, r.query, r.position, r.productId,
       CASE WHEN b.outcome = 'ok' THEN b.body END AS body,
       coalesce(b.outcome = 'empty', false) AS empty
FROM @rank_hits AS r
LEFT JOIN bodies b USING (run_id, productId)
