-- The registry with the best finished run added as the newest production version.
WITH runs AS (
    SELECT * REPLACE (IF(isnan(auroc), NULL, auroc) AS auroc) FROM training_runs
)
SELECT model_version, run_id, model_stage, auroc, false AS is_new
FROM model_versions LEFT JOIN runs USING (run_id)
UNION ALL
(SELECT (SELECT coalesce(max(model_version), 0) + 1 FROM model_versions),
        run_id, 'Production', auroc, true
 FROM runs WHERE model_tag = 'turbine_gbt' AND run_status = 'FINISHED'
 ORDER BY auroc DESC NULLS LAST, started_at DESC, run_id LIMIT 1)
