-- Per run, query and non-blank publisher of its search hits: the body of the publisher's first successful response.
WITH names AS (
    SELECT DISTINCT run_id, query, publisherName
    FROM @assemble_search_pages AS hits
    WHERE publisherName IS NOT NULL
      AND NOT regexp_full_match(publisherName, '[\s\x0b\x1c-\x1f\x85\p{Z}]*')
),
firsts AS (
    SELECT run_id, request_key AS publisherName, body
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, request_key
                                       ORDER BY attempt, response_id) AS rn
          FROM crawl_responses
          WHERE kind = 'publisher' AND status = 200
            AND coalesce(lower(content_type) LIKE 'application/json%', false))
    WHERE rn = 1
)
SELECT n.run_id, n.query, n.publisherName, f.body AS payload
FROM names n LEFT JOIN firsts f USING (run_id, publisherName)
