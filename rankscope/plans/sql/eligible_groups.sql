-- Queries (null as its own group) with at least 10 product feature rows that have a position.
SELECT query, count(*) AS samples
FROM @product_features AS pf
WHERE position IS NOT NULL
GROUP BY query
HAVING count(*) >= 10
