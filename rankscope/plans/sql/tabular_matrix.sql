-- Long model-input matrix of the product-feature preset: one value per row and input column, codes for query and categoryId, nulls as 0.
WITH pf AS (SELECT * FROM @product_features AS p),
queries AS (
    SELECT query AS value, row_number() OVER (ORDER BY query) - 1 AS code
    FROM (SELECT DISTINCT query FROM pf WHERE query IS NOT NULL)
),
categories AS (
    SELECT categoryId AS value, row_number() OVER (ORDER BY categoryId) - 1 AS code
    FROM (SELECT DISTINCT categoryId FROM pf WHERE categoryId IS NOT NULL)
),
numbers AS (
    SELECT run_id, query AS query_key, position, categoryId AS category_key,
           COLUMNS(lambda col: col NOT IN ('run_id', 'query', 'position', 'productId', 'categoryId',
                                            'language', 'releaseDateUtc', 'lastUpdateDateUtc'))::DOUBLE
    FROM pf
),
coded AS (
    SELECT n.* EXCLUDE (category_key),
           CAST(coalesce(q.code, (SELECT count(*) FROM queries)) AS DOUBLE) AS query,
           CAST(coalesce(c.code, (SELECT count(*) FROM categories)) AS DOUBLE) AS categoryId
    FROM numbers n
    LEFT JOIN queries q ON n.query_key = q.value
    LEFT JOIN categories c ON n.category_key = c.value
),
long AS (
    SELECT * FROM coded
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (run_id, query_key, position))))
)
SELECT run_id, query_key AS query, position, feature, coalesce(value, 0.0) AS value
FROM long
