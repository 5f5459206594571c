-- Search rank per run and query: hits with an id, the first hit of each product, numbered from 1 in hit order.
WITH firsts AS (
    SELECT run_id, query, productId, min(hit_seq) AS hit_seq
    FROM @assemble_search_pages AS hits
    WHERE productId IS NOT NULL AND productId <> ''
    GROUP BY run_id, query, productId
)
SELECT run_id, query,
       row_number() OVER (PARTITION BY run_id, query ORDER BY hit_seq) AS position,
       productId
FROM firsts
