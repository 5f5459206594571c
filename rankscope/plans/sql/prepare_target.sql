-- Training label ln(1 + position) of every product feature row with a position.
SELECT run_id, query, position, ln(1 + position) AS label
FROM @product_features AS pf
WHERE position IS NOT NULL
