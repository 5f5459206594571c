-- Codes of query and categoryId in code-point order of their distinct values; null takes the next free code.
WITH pf AS (SELECT * FROM @product_features AS p),
queries AS (
    SELECT query AS value, CAST(row_number() OVER (ORDER BY query) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT query FROM pf WHERE query IS NOT NULL)
),
categories AS (
    SELECT categoryId AS value, CAST(row_number() OVER (ORDER BY categoryId) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT categoryId FROM pf WHERE categoryId IS NOT NULL)
)
SELECT pf.run_id, pf.query, pf.position,
       CAST(coalesce(q.code, (SELECT count(*) FROM queries)) AS INTEGER) AS query_code,
       CAST(coalesce(c.code, (SELECT count(*) FROM categories)) AS INTEGER) AS categoryId_code
FROM pf
LEFT JOIN queries q ON pf.query = q.value
LEFT JOIN categories c ON pf.categoryId = c.value
