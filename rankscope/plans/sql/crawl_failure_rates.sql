-- Outcome counts, attempts and failure share per run and request kind.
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
    SELECT run_id, kind, request_key, page, attempt, body
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, kind, request_key, page
                                       ORDER BY attempt, response_id) AS rn
          FROM counted WHERE success)
    WHERE rn = 1
),
outcomes AS (
    SELECT r.run_id, r.kind,
           CASE WHEN f.attempt IS NULL OR (s.stop_at IS NOT NULL AND f.attempt > s.stop_at) THEN 'failed'
                WHEN f.body IS NULL OR trim(f.body) IN ('', '{}') THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM requests r
    LEFT JOIN firsts f USING (run_id, kind, request_key, page)
    LEFT JOIN stops s USING (run_id, kind, request_key, page)
),
per_kind AS (
    SELECT run_id, kind, count(*) AS requests,
           count(*) FILTER (WHERE outcome = 'ok') AS ok,
           count(*) FILTER (WHERE outcome = 'empty') AS empty,
           count(*) FILTER (WHERE outcome = 'failed') AS failed
    FROM outcomes GROUP BY run_id, kind
),
attempts AS (SELECT run_id, kind, count(*) AS attempts FROM crawl_responses GROUP BY run_id, kind)
SELECT p.run_id, p.kind, p.requests, p.ok, p.empty, p.failed, a.attempts,
       p.failed / p.requests AS failure_rate
FROM per_kind p JOIN attempts a USING (run_id, kind)
