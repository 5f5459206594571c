-- The 32-column numeric product table of ranked products with a non-empty body (as_of 2027-01-01).
WITH bodies AS (
    SELECT run_id, query, position, productId, product AS p
    FROM product_records
    WHERE product IS NOT NULL AND NOT (
        product.title IS NULL AND product.shortTitle IS NULL AND product.description IS NULL
        AND product.shortDescription IS NULL AND product.categoryId IS NULL
        AND product.language IS NULL AND product.releaseDateUtc IS NULL
        AND product.lastUpdateDateUtc IS NULL AND product.averageRating IS NULL
        AND product.price IS NULL AND product.ratingCount IS NULL
        AND product.approximateSizeInBytes IS NULL AND product.maxInstallSizeInBytes IS NULL
        AND product.hasAddOns IS NULL AND product.hasThirdPartyIAPs IS NULL
        AND product.supportedLanguages IS NULL AND product.platforms IS NULL
        AND product.features IS NULL AND product.permissionsRequired IS NULL
        AND product.images IS NULL AND product.screenshots IS NULL AND product.trailers IS NULL
        AND product.skusSummary IS NULL AND product.productRatings IS NULL)
),
raw AS (
    SELECT run_id, query, position, productId,
           coalesce(length(p.title), 0) AS title_length,
           coalesce(len(regexp_extract_all(p.title, '[\p{L}\p{N}_]+')), 0) AS title_word_count,
           coalesce(length(p.shortTitle), 0) AS shortTitle_length,
           coalesce(length(p.description), 0) AS description_length,
           coalesce(len(regexp_extract_all(p.description, '[\p{L}\p{N}_]+')), 0) AS description_word_count,
           coalesce(length(p.shortDescription), 0) AS shortDescription_length,
           coalesce(len(p.supportedLanguages), 0) AS supportedLanguages_count,
           coalesce(len(p.platforms), 0) AS platforms_count,
           coalesce(len(p.features), 0) AS features_count,
           coalesce(len(p.permissionsRequired), 0) AS permissionsRequired_count,
           coalesce(len(p.images), 0) AS images_count,
           coalesce(len(p.screenshots), 0) AS screenshots_count,
           coalesce(len(p.trailers), 0) AS trailers_count,
           coalesce(len(p.productRatings[1].interactiveElements), 0) AS interactiveElements_count,
           coalesce(p.averageRating, 0.0) AS averageRating,
           coalesce(p.ratingCount, 0) AS ratingCount,
           coalesce(p.price, 0.0) AS price,
           coalesce(p.skusSummary[1].msrp, 0.0) AS msrp,
           coalesce(p.approximateSizeInBytes, 0) AS approximateSizeInBytes,
           coalesce(p.maxInstallSizeInBytes, 0) AS maxInstallSizeInBytes,
           CASE WHEN p.hasAddOns THEN 1 ELSE 0 END AS hasAddOns,
           CASE WHEN p.hasThirdPartyIAPs THEN 1 ELSE 0 END AS hasThirdPartyIAPs,
           CASE WHEN p.productRatings[1].hasInAppPurchases THEN 1 ELSE 0 END AS hasInAppPurchases,
           coalesce(p.categoryId, '') AS categoryId,
           coalesce(p.language, '') AS language,
           CAST(try_cast(regexp_replace(trim(p.releaseDateUtc), '(\.[0-9]{6})[0-9]+', '\1')
                AS TIMESTAMPTZ) AS DATE) AS releaseDateUtc,
           CAST(try_cast(regexp_replace(trim(p.lastUpdateDateUtc), '(\.[0-9]{6})[0-9]+', '\1')
                AS TIMESTAMPTZ) AS DATE) AS lastUpdateDateUtc
    FROM bodies
)
SELECT run_id, query, position, productId,
       CASE WHEN title_length > -1 THEN ln(1 + title_length) END AS title_length,
       CASE WHEN title_word_count > -1 THEN ln(1 + title_word_count) END AS title_word_count,
       CAST(shortTitle_length AS BIGINT) AS shortTitle_length,
       CASE WHEN description_length > -1 THEN ln(1 + description_length) END AS description_length,
       CASE WHEN description_word_count > -1 THEN ln(1 + description_word_count) END AS description_word_count,
       CASE WHEN shortDescription_length > -1 THEN ln(1 + shortDescription_length) END AS shortDescription_length,
       CAST(supportedLanguages_count AS BIGINT) AS supportedLanguages_count,
       CASE WHEN platforms_count > -1 THEN ln(1 + platforms_count) END AS platforms_count,
       CASE WHEN features_count > -1 THEN ln(1 + features_count) END AS features_count,
       CASE WHEN permissionsRequired_count > -1 THEN ln(1 + permissionsRequired_count) END AS permissionsRequired_count,
       CASE WHEN images_count > -1 THEN ln(1 + images_count) END AS images_count,
       CASE WHEN screenshots_count > -1 THEN ln(1 + screenshots_count) END AS screenshots_count,
       CAST(trailers_count AS BIGINT) AS trailers_count,
       CAST(interactiveElements_count AS BIGINT) AS interactiveElements_count,
       CASE WHEN averageRating > -1 THEN ln(1 + averageRating) END AS averageRating,
       CASE WHEN ratingCount > -1 THEN ln(1 + ratingCount) END AS ratingCount,
       price,
       CASE WHEN msrp > -1 THEN ln(1 + msrp) END AS msrp,
       CASE WHEN approximateSizeInBytes > -1 THEN ln(1 + approximateSizeInBytes) END AS approximateSizeInBytes,
       CASE WHEN maxInstallSizeInBytes > -1 THEN ln(1 + maxInstallSizeInBytes) END AS maxInstallSizeInBytes,
       hasAddOns, hasThirdPartyIAPs, hasInAppPurchases, categoryId, language,
       releaseDateUtc, lastUpdateDateUtc,
       CASE WHEN date_diff('day', releaseDateUtc, DATE '2027-01-01') > -1
            THEN ln(1 + date_diff('day', releaseDateUtc, DATE '2027-01-01')) END AS days_since_release,
       CASE WHEN date_diff('day', lastUpdateDateUtc, DATE '2027-01-01') > -1
            THEN ln(1 + date_diff('day', lastUpdateDateUtc, DATE '2027-01-01')) END AS days_since_update
FROM raw
