-- Assembled reviews fanned out to every ranked (run, query, position) of their product.
SELECT r.run_id, r.query, r.position, r.productId, a.review_seq, a.rating, a.helpfulPositive,
       a.helpfulNegative, a.title, a.reviewText, a.publishedDate
FROM @rank_hits AS r
JOIN @assemble_reviews AS a USING (run_id, productId)
