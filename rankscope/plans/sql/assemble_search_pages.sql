-- Search hits per run and query, numbered across pages 1..last (the first page without a cursor); a failed or missing page voids the query.
WITH pages AS (
    SELECT run_id, request_key AS query, page, usable AS ok,
           CASE WHEN usable AND json_valid(body) THEN from_json(body,
                '{"productsList": [{"productId": "VARCHAR", "title": "VARCHAR", "publisherName": "VARCHAR"}], "cursor": "VARCHAR"}')
           END AS b
    FROM @resolved_requests AS rr
    WHERE kind = 'search'
),
lasts AS (
    SELECT run_id, query, min(page) FILTER (WHERE ok AND b.cursor IS NULL) AS last_page
    FROM pages GROUP BY run_id, query
),
complete AS (
    SELECT l.run_id, l.query, l.last_page
    FROM lasts l JOIN pages p USING (run_id, query)
    WHERE l.last_page IS NOT NULL
    GROUP BY l.run_id, l.query, l.last_page
    HAVING count(*) FILTER (WHERE p.ok AND p.page BETWEEN 1 AND l.last_page) = l.last_page
),
read_pages AS (
    SELECT p.run_id, p.query, p.page, p.b,
           coalesce(sum(coalesce(len(p.b.productsList), 0)) OVER (
               PARTITION BY p.run_id, p.query ORDER BY p.page
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_hits
    FROM pages p JOIN complete c USING (run_id, query)
    WHERE p.page BETWEEN 1 AND c.last_page
),
hits AS (
    SELECT run_id, query, offset_hits, unnest(b.productsList) AS hit,
           generate_subscripts(b.productsList, 1) AS i
    FROM read_pages
)
SELECT run_id, query, CAST(offset_hits + i AS BIGINT) AS hit_seq,
       hit.productId AS productId, hit.title AS title, hit.publisherName AS publisherName
FROM hits
