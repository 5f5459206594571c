-- The first 50 review_features documents, by row id, of the query with the most such documents.
WITH docs AS (
    SELECT row_id, data, json_extract_string(data, '$.query') AS q
    FROM feature_history WHERE kind = 'review_features'
),
busiest AS (
    SELECT q FROM docs WHERE q IS NOT NULL
    GROUP BY q ORDER BY count(*) DESC, q LIMIT 1
)
SELECT row_id, TRY_CAST(json_extract_string(data, '$.position') AS BIGINT) AS position,
       json_extract_string(data, '$.productId') AS productId, data
FROM docs
WHERE q = (SELECT q FROM busiest)
ORDER BY row_id
LIMIT 50
