-- First counted success per requested page and its outcome.
WITH counted AS (
    SELECT *,
           status = 200 AND coalesce(lower(content_type) LIKE 'application/json%', false) AS success,
           error IS NOT NULL AND error <> 'timeout' AS fatal
    FROM crawl_responses
    WHERE attempt BETWEEN 1 AND 6
),
requests AS (SELECT DISTINCT run_id, kind, request_key, page FROM crawl_responses),
stops AS (
    SELECT run_id, kind, request_key, page, min(attempt) AS stop_at
    FROM counted WHERE fatal GROUP BY run_id, kind, request_key, page
),
firsts AS (
    SELECT run_id, kind, request_key, page, attempt, response_id, body
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, kind, request_key, page
                                       ORDER BY attempt, response_id) AS rn
          FROM counted WHERE success)
    WHERE rn = 1
),
joined AS (
    SELECT r.run_id, r.kind, r.request_key, r.page, f.attempt, f.response_id, f.body,
           f.attempt IS NOT NULL AND (s.stop_at IS NULL OR f.attempt <= s.stop_at) AS usable
    FROM requests r
    LEFT JOIN firsts f USING (run_id, kind, request_key, page)
    LEFT JOIN stops s USING (run_id, kind, request_key, page)
)
SELECT run_id, kind, request_key, page,
       CASE WHEN usable THEN attempt END AS attempt,
       CASE WHEN usable THEN response_id END AS response_id,
       CASE WHEN NOT usable THEN 'failed'
            WHEN body IS NULL OR trim(body) IN ('', '{}') THEN 'empty'
            ELSE 'ok' END AS outcome
FROM joined
