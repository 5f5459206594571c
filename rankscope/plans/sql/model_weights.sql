-- Global RMSE per study and model (first value of its rmse column) and its weight proportional to 1/RMSE.
WITH files AS (
    SELECT study_id, model,
           list_filter(string_split(content, chr(10)), lambda s: trim(s) <> '') AS l
    FROM study_files WHERE kind = 'summary' AND scope = 'global'
),
firsts AS (
    SELECT study_id, model,
           TRY_CAST(trim(string_split(l[2], ',')[list_position(
               list_transform(string_split(l[1], ','), lambda c: lower(trim(c))), 'rmse')])
               AS DOUBLE) AS x
    FROM files
),
usable AS (
    SELECT study_id, model, CASE WHEN NOT isnan(x) THEN x END AS rmse,
           coalesce(NOT isnan(x) AND x >= 0 AND NOT isinf(x), false) AS ok
    FROM firsts
),
per_study AS (
    SELECT study_id, count(*) FILTER (WHERE ok AND rmse = 0) AS zeros,
           sum(1.0 / rmse) FILTER (WHERE ok AND rmse > 0) AS inverse_sum
    FROM usable GROUP BY study_id
)
SELECT study_id, model, rmse,
       CASE WHEN NOT ok THEN NULL
            WHEN zeros > 0 THEN CASE WHEN rmse = 0 THEN 1.0 / zeros ELSE 0.0 END
            ELSE (1.0 / rmse) / inverse_sum END AS weight
FROM usable JOIN per_study USING (study_id)
