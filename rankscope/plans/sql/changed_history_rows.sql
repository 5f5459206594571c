-- Stored feature rows with several documents: how many, and how many distinct versions (key order ignored, NaN as null, numbers as numbers).
WITH docs AS (
    SELECT row_id, kind, data,
           json_extract_string(data, '$.query') AS query,
           TRY_CAST(json_extract_string(data, '$.position') AS BIGINT) AS position,
           json_extract_string(data, '$.productId') AS productId
    FROM feature_history
    WHERE json_valid(data) AND json_type(data) = 'OBJECT'
),
entries AS (
    SELECT row_id, key_name, json_extract_string(data, '$."' || key_name || '"') AS v
    FROM (SELECT row_id, data, unnest(json_keys(data)) AS key_name FROM docs)
),
tokens AS (
    SELECT row_id, key_name,
           CASE WHEN v IS NULL OR v = 'NaN' THEN chr(0)
                WHEN NOT isnan(TRY_CAST(trim(v) AS DOUBLE))
                    THEN 'n' || CAST(TRY_CAST(trim(v) AS DOUBLE) AS VARCHAR)
                ELSE 's' || v END AS token
    FROM entries
),
canonical AS (
    SELECT row_id, string_agg(key_name || '=' || token, chr(1) ORDER BY key_name) AS canon
    FROM tokens GROUP BY row_id
),
versions AS (
    SELECT d.row_id, d.kind, d.query, d.position, d.productId, coalesce(c.canon, '') AS canon
    FROM docs d LEFT JOIN canonical c USING (row_id)
)
SELECT kind, query, position, productId, count(*) AS documents,
       count(DISTINCT canon) AS distinct_versions, min(row_id) AS first_row_id,
       max(row_id) AS last_row_id
FROM versions
GROUP BY kind, query, position, productId
HAVING count(*) > 1
