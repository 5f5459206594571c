-- One row per set of review lines equal in every column but line_id: the lowest line_id and the set size.
WITH sets AS (
    SELECT run_id, query, position, productId, review_seq, rating, helpfulPositive,
           helpfulNegative, title, reviewText, publishedDate,
           min(line_id) AS line_id, count(*) AS copies
    FROM review_records
    GROUP BY run_id, query, position, productId, review_seq, rating, helpfulPositive,
             helpfulNegative, title, reviewText, publishedDate
)
SELECT line_id, run_id, query, position, productId, review_seq, rating, helpfulPositive,
       helpfulNegative, title, reviewText, publishedDate, copies
FROM sets
