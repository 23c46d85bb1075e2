-- Each registered model's quality, and how many production forecasts it would change.
-- with: registered_models, margins, outcomes, auroc_per_version
SELECT m.model_version, model_stage, count(o.status) AS row_count,
       avg((o.status = o.status_forecast)::INTEGER) AS accuracy, auroc,
       count(*) FILTER (o.status_forecast <> p.status_forecast) AS changed_forecasts
FROM registered_models m
LEFT JOIN outcomes o USING (model_version)
LEFT JOIN auroc_per_version USING (model_version)
LEFT JOIN margins p ON p.is_production AND p.features = o.features
GROUP BY ALL
