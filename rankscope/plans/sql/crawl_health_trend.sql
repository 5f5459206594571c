-- Failure share per request kind and run, with the kind's previous run and the change.
WITH rates AS (SELECT * FROM @crawl_failure_rates AS r)
SELECT kind, run_id, requests, failed, failure_rate,
       lag(run_id) OVER w AS previous_run_id,
       lag(failure_rate) OVER w AS previous_failure_rate,
       failure_rate - lag(failure_rate) OVER w AS change
FROM rates
WINDOW w AS (PARTITION BY kind ORDER BY run_id)
