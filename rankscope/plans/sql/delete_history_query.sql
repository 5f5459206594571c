-- Per kind: documents of the busiest query (most documents, ties by smallest key) and all other documents.
WITH docs AS (SELECT kind, json_extract_string(data, '$.query') AS q FROM feature_history),
busiest AS (
    SELECT q FROM docs WHERE q IS NOT NULL
    GROUP BY q ORDER BY count(*) DESC, q LIMIT 1
)
SELECT kind,
       count(*) FILTER (WHERE q = (SELECT q FROM busiest)) AS deleted,
       count(*) FILTER (WHERE q IS DISTINCT FROM (SELECT q FROM busiest)) AS remaining
FROM docs GROUP BY kind
