-- The production model's area under the ROC curve.
-- with: registered_models, auroc_per_version
SELECT coalesce(positive_count, 0) AS positive_count,
       coalesce(negative_count, 0) AS negative_count, auroc
FROM registered_models LEFT JOIN auroc_per_version USING (model_version, is_production)
WHERE is_production
