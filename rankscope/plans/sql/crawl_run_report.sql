-- Per crawl run: queries, non-empty and empty product bodies, review lines and reviewed products.
WITH products AS (
    SELECT run_id, query,
           product IS NULL OR (
               product.title IS NULL AND product.shortTitle IS NULL
               AND product.description IS NULL AND product.shortDescription IS NULL
               AND product.categoryId IS NULL AND product.language IS NULL
               AND product.releaseDateUtc IS NULL AND product.lastUpdateDateUtc IS NULL
               AND product.averageRating IS NULL AND product.price IS NULL
               AND product.ratingCount IS NULL AND product.approximateSizeInBytes IS NULL
               AND product.maxInstallSizeInBytes IS NULL AND product.hasAddOns IS NULL
               AND product.hasThirdPartyIAPs IS NULL AND product.supportedLanguages IS NULL
               AND product.platforms IS NULL AND product.features IS NULL
               AND product.permissionsRequired IS NULL AND product.images IS NULL
               AND product.screenshots IS NULL AND product.trailers IS NULL
               AND product.skusSummary IS NULL AND product.productRatings IS NULL) AS empty
    FROM product_records
),
runs AS (SELECT run_id FROM product_records UNION SELECT run_id FROM review_records),
queries AS (
    SELECT run_id, count(DISTINCT query) AS queries
    FROM (SELECT run_id, query FROM product_records UNION ALL SELECT run_id, query FROM review_records)
    GROUP BY run_id
),
product_counts AS (
    SELECT run_id, count(*) FILTER (WHERE NOT empty) AS products,
           count(*) FILTER (WHERE empty) AS empty_products
    FROM products GROUP BY run_id
),
review_counts AS (
    SELECT run_id, count(*) AS reviews,
           count(DISTINCT (query, position, productId)) AS reviewed_products
    FROM review_records GROUP BY run_id
)
SELECT r.run_id, coalesce(q.queries, 0) AS queries, coalesce(p.products, 0) AS products,
       coalesce(p.empty_products, 0) AS empty_products, coalesce(v.reviews, 0) AS reviews,
       coalesce(v.reviewed_products, 0) AS reviewed_products
FROM runs r
LEFT JOIN queries q USING (run_id)
LEFT JOIN product_counts p USING (run_id)
LEFT JOIN review_counts v USING (run_id)
