-- Growths of a product's review count, between neighbouring runs, that are 20 or more and over 5 times its median growth.
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM crawl_responses)
),
counts AS (
    SELECT a.run_id, a.request_key AS productId, TRY_CAST(json_extract_string(c.body, '$.totalCount') AS BIGINT) AS n
    FROM @resolve_attempts a JOIN crawl_responses c USING (response_id)
    WHERE a.kind = 'reviews' AND a.page = 1
),
growths AS (
    SELECT now.productId, now.run_id, r.previous_run_id, now.n AS review_count, before.n AS previous_review_count,
           now.n - before.n AS growth
    FROM counts now JOIN runs r USING (run_id)
    JOIN counts before ON before.productId = now.productId AND before.run_id = r.previous_run_id
    WHERE now.n IS NOT NULL AND before.n IS NOT NULL
),
usual AS (SELECT productId, median(growth) AS usual_growth, count(*) AS growths FROM growths GROUP BY productId)
SELECT productId, run_id, previous_run_id, review_count, previous_review_count, growth, usual_growth
FROM growths JOIN usual USING (productId)
WHERE growths >= 3 AND growth >= 20 AND growth > 5 * usual_growth
