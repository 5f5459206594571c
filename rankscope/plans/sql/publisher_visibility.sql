-- Per run and publisher: queries and products ranked, best position, places among the first ten and their share.
WITH names AS (
    SELECT run_id, query, productId, first(publisherName ORDER BY hit_seq) AS publisherName
    FROM @assemble_search_pages GROUP BY run_id, query, productId
),
places AS (SELECT * FROM @rank_hits AS ranked JOIN names USING (run_id, query, productId)),
totals AS (SELECT run_id, count(*) FILTER (WHERE position <= 10) AS places FROM places GROUP BY run_id)
SELECT run_id, publisherName, count(DISTINCT query) AS queries, count(DISTINCT productId) AS products,
       min(position) AS best_position, count(*) FILTER (WHERE position <= 10) AS top_places,
       count(*) FILTER (WHERE position <= 10) / any_value(places) AS top_share
FROM places JOIN totals USING (run_id)
WHERE regexp_matches(publisherName, '\S')
GROUP BY run_id, publisherName
