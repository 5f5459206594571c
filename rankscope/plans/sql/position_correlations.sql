-- Per query and numeric product feature: rows and the Pearson correlation of the feature with position.
WITH pf AS (
    SELECT query, CAST(position AS DOUBLE) AS position,
           COLUMNS(lambda c: c NOT IN ('run_id', 'query', 'position', 'productId', 'categoryId',
                                       'language', 'releaseDateUtc', 'lastUpdateDateUtc'))::DOUBLE
    FROM @product_features AS p
),
long AS (
    SELECT * FROM pf
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (query, position))))
)
SELECT query, feature, count(*) AS rows,
       CASE WHEN stddev_samp(value) > 0 AND stddev_samp(position) > 0
            THEN covar_samp(value, position) / (stddev_samp(value) * stddev_samp(position)) END
           AS correlation
FROM long GROUP BY query, feature
