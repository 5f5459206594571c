-- Per kind and document key: documents of the kind, documents with the key, documents where it is missing or null.
WITH per_kind AS (SELECT kind, count(*) AS documents FROM feature_history GROUP BY kind),
entries AS (
    SELECT kind, data, unnest(json_keys(data)) AS key_name
    FROM feature_history WHERE json_valid(data) AND json_type(data) = 'OBJECT'
),
per_key AS (
    SELECT kind, key_name, count(*) AS present,
           count(*) FILTER (WHERE json_type(data, '$."' || key_name || '"') = 'NULL') AS null_values
    FROM entries GROUP BY kind, key_name
)
SELECT k.kind, k.key_name, p.documents, k.present,
       p.documents - k.present + k.null_values AS nulls
FROM per_key k JOIN per_kind p USING (kind)
