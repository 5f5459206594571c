-- Distinct queries and runs, appearances, best and mean position per product.
SELECT productId, count(DISTINCT query) AS queries, count(DISTINCT run_id) AS runs,
       count(*) AS appearances, min(position) AS best_position, avg(position) AS mean_position
FROM product_records GROUP BY productId
