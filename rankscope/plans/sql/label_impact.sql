-- Impact label of every standardised importance row from its signed mean SHAP.
SELECT file_id, line, feature, mean_shap,
       CASE WHEN mean_shap < 0 THEN 'positive' WHEN mean_shap > 0 THEN 'negative'
            ELSE 'neutral' END AS label
FROM @standardize_importance AS s
