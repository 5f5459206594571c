-- Per study, model and feature: how often it is in the top 30 of the per-query importance files, shares, ranks and impact shares.
WITH per_query_files AS (
    SELECT file_id, study_id, model FROM study_files
    WHERE kind = 'importance' AND scope = 'per_query'
),
totals AS (
    SELECT study_id, model, count(*) AS queries_total FROM per_query_files GROUP BY study_id, model
),
tops AS (
    SELECT t.* FROM @top_features AS t WHERE t.file_id IN (SELECT file_id FROM per_query_files)
),
agg AS (
    SELECT study_id, model, feature, count(*) AS appearances,
           avg(normalized_importance) AS mean_normalized_importance,
           median(normalized_importance) AS median_normalized_importance,
           avg(rank) AS mean_rank,
           count(*) FILTER (WHERE impact_shap = 'positive') AS pos,
           count(*) FILTER (WHERE impact_shap = 'negative') AS neg,
           count(*) FILTER (WHERE impact_shap = 'neutral') AS neu
    FROM tops GROUP BY study_id, model, feature
)
SELECT a.study_id, a.model, a.feature, a.appearances, t.queries_total,
       a.appearances / t.queries_total AS presence_rate,
       a.mean_normalized_importance, a.median_normalized_importance, a.mean_rank,
       a.pos / a.appearances AS pos_share, a.neg / a.appearances AS neg_share,
       a.neu / a.appearances AS neu_share,
       a.mean_normalized_importance * (a.appearances / t.queries_total) AS score_equal
FROM agg a JOIN totals t USING (study_id, model)
