-- One report line per model with a global RMSE, or a fallback line for a study without any.
WITH lines AS (
    SELECT study_id, model, printf('- **%s**: RMSE = %.5f', model, rmse) AS line
    FROM @model_weights AS w WHERE rmse IS NOT NULL
)
SELECT study_id, model, line FROM lines
UNION ALL
SELECT DISTINCT study_id, NULL AS model, '- No global summaries found.' AS line
FROM study_files
WHERE study_id NOT IN (SELECT study_id FROM lines)
