-- One (feature, score, mean_shap, impact_shap) row per data line of every importance file.
WITH files AS (
    SELECT file_id, study_id, model, scope, query,
           list_filter(string_split(content, chr(10)), lambda s: trim(s) <> '') AS l
    FROM study_files WHERE kind = 'importance'
),
lines AS (
    SELECT file_id, study_id, model, scope, query,
           list_transform(string_split(l[1], ','), lambda c: trim(c)) AS header,
           unnest(l[2:]) AS text, unnest(range(1, len(l))) AS line
    FROM files
),
cells AS (
    SELECT *, list_transform(string_split(text, ','), lambda c: nullif(trim(c), '')) AS v
    FROM lines
),
column_checks AS (
    SELECT file_id, j,
           min(CASE WHEN v[j] IS NULL
                         OR v[j] IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null', 'NULL', 'None',
                                     '#N/A', '-nan')
                         OR TRY_CAST(v[j] AS DOUBLE) IS NOT NULL THEN 1 ELSE 0 END) AS ok,
           count(*) FILTER (WHERE v[j] IS NOT NULL
                            AND v[j] NOT IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null',
                                             'NULL', 'None', '#N/A', '-nan')) AS filled
    FROM cells CROSS JOIN range(1, 17) AS t(j)
    WHERE j <= len(header)
    GROUP BY file_id, j
),
numeric_columns AS (
    SELECT file_id, min(j) AS num_idx FROM column_checks WHERE ok = 1 AND filled > 0
    GROUP BY file_id
),
located AS (
    SELECT c.*, n.num_idx,
           coalesce(list_position(header, 'feature'), list_position(header, 'term'),
                    list_position(header, 'token'), list_position(header, 'ngram'),
                    list_position(header, 'word'), list_position(header, 'feature_name'),
                    list_position(header, 'name'), 1) AS name_idx,
           coalesce(list_position(header, 'importance'), list_position(header, 'gain'),
                    list_position(header, 'Gain'), list_position(header, 'score'),
                    list_position(header, 'weight'), list_position(header, 'split'),
                    list_position(header, 'importance_gain'),
                    list_position(header, 'importance_gain_normalized'),
                    list_position(header, 'mean_gain'), list_position(header, 'avg_gain')) AS score_idx,
           list_position(header, 'mean_shap') AS shap_idx,
           list_position(header, 'impact_shap') AS impact_idx
    FROM cells c LEFT JOIN numeric_columns n USING (file_id)
),
valued AS (
    SELECT *,
           CASE WHEN NOT isnan(TRY_CAST(v[score_idx] AS DOUBLE)) THEN TRY_CAST(v[score_idx] AS DOUBLE) END AS s_named,
           CASE WHEN NOT isnan(TRY_CAST(v[shap_idx] AS DOUBLE)) THEN TRY_CAST(v[shap_idx] AS DOUBLE) END AS s_shap,
           CASE WHEN NOT isnan(TRY_CAST(v[num_idx] AS DOUBLE)) THEN TRY_CAST(v[num_idx] AS DOUBLE) END AS s_num
    FROM located
),
scored AS (
    SELECT file_id, study_id, model, scope, query, line, v[name_idx] AS feature,
           abs(CASE WHEN score_idx IS NOT NULL THEN coalesce(s_named, 0.0)
                    WHEN shap_idx IS NOT NULL THEN coalesce(s_shap, 0.0)
                    WHEN num_idx IS NOT NULL THEN coalesce(s_num, 0.0) END) AS score,
           CASE WHEN shap_idx IS NOT NULL THEN s_shap END AS mean_shap,
           CASE WHEN impact_idx IS NOT NULL AND v[impact_idx] IS NOT NULL
                     AND v[impact_idx] NOT IN ('', 'n/a', 'N/A', 'NA', 'nan', 'NaN', 'null',
                                               'NULL', 'None', '#N/A', '-nan')
                THEN v[impact_idx] END AS impact_shap
    FROM valued
)
SELECT file_id, study_id, model, scope, query, CAST(line AS INTEGER) AS line, feature, score,
       mean_shap, impact_shap
FROM scored WHERE score IS NOT NULL
