-- Final state of the streamed review aggregates per ranked product.
WITH lines AS (
    SELECT run_id, query, position, productId,
           coalesce(rating, 0.0) AS r,
           coalesce(len(regexp_extract_all(reviewText, '[\p{L}\p{N}_]+')), 0) AS words
    FROM review_records
)
SELECT run_id, query, position, productId,
       count(*) AS review_count,
       avg(r) AS average_review_rating,
       median(r) AS median_review_rating,
       avg(CASE WHEN words = 0 THEN 1.0 ELSE 0.0 END) AS percent_empty_reviews
FROM lines
GROUP BY run_id, query, position, productId
