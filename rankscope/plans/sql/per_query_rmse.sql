-- Data lines of the per-query summary files: query, samples and rmse found by column name in any case.
WITH files AS (
    SELECT study_id, model,
           list_filter(string_split(content, chr(10)), lambda s: trim(s) <> '') AS l
    FROM study_files WHERE kind = 'summary' AND scope = 'per_query'
),
lines AS (
    SELECT study_id, model,
           list_transform(string_split(l[1], ','), lambda c: lower(trim(c))) AS header,
           unnest(l[2:]) AS line
    FROM files
),
cells AS (
    SELECT study_id, model, header,
           list_transform(string_split(line, ','), lambda c: trim(c)) AS v
    FROM lines
),
numbers AS (
    SELECT study_id, model, v[list_position(header, 'query')] AS query,
           TRY_CAST(v[list_position(header, 'samples')] AS DOUBLE) AS samples,
           TRY_CAST(v[list_position(header, 'rmse')] AS DOUBLE) AS rmse
    FROM cells
)
SELECT study_id, model, query,
       CASE WHEN NOT isnan(samples) THEN TRY_CAST(trunc(samples) AS BIGINT) END AS samples,
       CASE WHEN NOT isnan(rmse) THEN rmse END AS rmse
FROM numbers
