-- Review feature rows aligned to a fixed feature list; an absent or null feature is 0.
WITH rf AS (SELECT * FROM @review_features AS r)
SELECT run_id, query, position, productId, 0 AS idx, 'review_count' AS feature,
       coalesce(CAST(review_count AS DOUBLE), 0.0) AS value FROM rf
UNION ALL
SELECT run_id, query, position, productId, 1, 'average_review_rating',
       coalesce(CAST(average_review_rating AS DOUBLE), 0.0) FROM rf
UNION ALL
SELECT run_id, query, position, productId, 2, 'avg_positive_votes',
       coalesce(CAST(avg_positive_votes AS DOUBLE), 0.0) FROM rf
UNION ALL
SELECT run_id, query, position, productId, 3, 'ratingCount', 0.0 FROM rf
UNION ALL
SELECT run_id, query, position, productId, 4, 'percent_empty_reviews',
       coalesce(CAST(percent_empty_reviews AS DOUBLE), 0.0) FROM rf
