-- Lines and distinct queries per run of the product and review snapshot lines assembled from crawl responses.
SELECT run_id, 'products' AS snapshot, count(*) AS lines, count(DISTINCT query) AS queries
FROM @attach_products AS p GROUP BY run_id
UNION ALL
SELECT run_id, 'reviews' AS snapshot, count(*) AS lines, count(DISTINCT query) AS queries
FROM @attach_reviews AS r GROUP BY run_id
