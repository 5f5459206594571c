-- Per run and hour: responses and successes within 24 hours of the run's first response, and later ones.
WITH flagged AS (
    SELECT run_id, date_trunc('hour', landed_at) AS hour,
           status = 200 AND coalesce(lower(content_type) LIKE 'application/json%', false) AS success,
           landed_at > min(landed_at) OVER (PARTITION BY run_id) + INTERVAL 24 HOUR AS late
    FROM crawl_responses
)
SELECT run_id, hour,
       count(*) FILTER (WHERE NOT late) AS responses,
       count(*) FILTER (WHERE NOT late AND success) AS successes,
       count(*) FILTER (WHERE late) AS late
FROM flagged GROUP BY run_id, hour
