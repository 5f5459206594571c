-- Review list per run and product: linked successful pages from page 1, numbered in page then list order, at most 200.
WITH pages AS (
    SELECT run_id, request_key AS productId, page, usable AS ok,
           CASE WHEN usable AND json_valid(body) THEN from_json(body,
                '{"items": [{"rating": "DOUBLE", "helpfulPositive": "BIGINT", "helpfulNegative": "BIGINT", "title": "VARCHAR", "reviewText": "VARCHAR", "publishedDate": "VARCHAR"}], "hasMorePages": "BOOLEAN", "nextPageNumber": "INTEGER", "totalCount": "BIGINT"}')
           END AS b
    FROM @resolved_requests AS rr
    WHERE kind = 'reviews'
),
linked AS (
    SELECT *,
           ok AND coalesce(page = 1 OR (lag(page) OVER w = page - 1
                                        AND coalesce(lag(b.hasMorePages) OVER w, false)
                                        AND lag(b.nextPageNumber) OVER w = page), false) AS readable
    FROM pages
    WINDOW w AS (PARTITION BY run_id, productId ORDER BY page)
),
read AS (
    SELECT *,
           sum(CASE WHEN readable THEN 0 ELSE 1 END) OVER (
               PARTITION BY run_id, productId ORDER BY page
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken,
           coalesce(sum(coalesce(len(b.items), 0)) OVER (
               PARTITION BY run_id, productId ORDER BY page
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_items
    FROM linked
),
items AS (
    SELECT run_id, productId, offset_items, unnest(b.items) AS item,
           generate_subscripts(b.items, 1) AS i
    FROM read WHERE broken = 0
)
SELECT run_id, productId, CAST(offset_items + i AS BIGINT) AS review_seq,
       item.rating AS rating, item.helpfulPositive AS helpfulPositive,
       item.helpfulNegative AS helpfulNegative, item.title AS title,
       item.reviewText AS reviewText, item.publishedDate AS publishedDate
FROM items
WHERE offset_items + i <= 200
