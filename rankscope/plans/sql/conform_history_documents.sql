-- Typed product feature rows of the stored product_features documents, with lenient casts; other keys dropped.
WITH docs AS (
    SELECT row_id, data FROM feature_history WHERE kind = 'product_features'
)
SELECT row_id,
       json_extract_string(data, '$.query') AS query,
       coalesce(TRY_CAST(trim(json_extract_string(data, '$.position')) AS BIGINT),
                CASE WHEN TRY_CAST(trim(json_extract_string(data, '$.position')) AS DOUBLE)
                          = floor(TRY_CAST(trim(json_extract_string(data, '$.position')) AS DOUBLE))
                     THEN TRY_CAST(TRY_CAST(trim(json_extract_string(data, '$.position')) AS DOUBLE) AS BIGINT)
                END) AS position,
       json_extract_string(data, '$.productId') AS productId,
       TRY_CAST(trim(json_extract_string(data, '$.averageRating')) AS DOUBLE) AS averageRating,
       TRY_CAST(trim(json_extract_string(data, '$.ratingCount')) AS DOUBLE) AS ratingCount,
       TRY_CAST(trim(json_extract_string(data, '$.price')) AS DOUBLE) AS price,
       TRY_CAST(trim(json_extract_string(data, '$.msrp')) AS DOUBLE) AS msrp,
       TRY_CAST(trim(json_extract_string(data, '$.description_length')) AS DOUBLE) AS description_length,
       CASE WHEN lower(trim(json_extract_string(data, '$.hasAddOns'))) IN ('1', 'true', 't', 'yes', 'y') THEN true
            WHEN lower(trim(json_extract_string(data, '$.hasAddOns'))) IN ('0', 'false', 'f', 'no', 'n') THEN false
            WHEN lower(trim(json_extract_string(data, '$.hasAddOns'))) <> '' THEN true END AS hasAddOns,
       CASE WHEN lower(trim(json_extract_string(data, '$.hasThirdPartyIAPs'))) IN ('1', 'true', 't', 'yes', 'y') THEN true
            WHEN lower(trim(json_extract_string(data, '$.hasThirdPartyIAPs'))) IN ('0', 'false', 'f', 'no', 'n') THEN false
            WHEN lower(trim(json_extract_string(data, '$.hasThirdPartyIAPs'))) <> '' THEN true END AS hasThirdPartyIAPs,
       CASE WHEN lower(trim(json_extract_string(data, '$.hasInAppPurchases'))) IN ('1', 'true', 't', 'yes', 'y') THEN true
            WHEN lower(trim(json_extract_string(data, '$.hasInAppPurchases'))) IN ('0', 'false', 'f', 'no', 'n') THEN false
            WHEN lower(trim(json_extract_string(data, '$.hasInAppPurchases'))) <> '' THEN true END AS hasInAppPurchases,
       json_extract_string(data, '$.categoryId') AS categoryId,
       json_extract_string(data, '$.language') AS language,
       CAST(try_cast(regexp_replace(trim(json_extract_string(data, '$.releaseDateUtc')),
                                    '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS DATE) AS releaseDateUtc,
       CAST(try_cast(regexp_replace(trim(json_extract_string(data, '$.lastUpdateDateUtc')),
                                    '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ) AS DATE) AS lastUpdateDateUtc
FROM docs
