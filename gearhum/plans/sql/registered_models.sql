-- The versions that have a saved model, and which of them is the production model.
SELECT model_version, model_stage, label_names, scales, trees,
       model_version = max(model_version) FILTER (model_stage = 'Production') OVER ()
           AS is_production
FROM model_versions JOIN saved_models USING (run_id)
