-- Each reading's forecast by the model in force, the staged one being released at the cutover.
-- with: readings, registered_models, margins
WITH assigned AS (
    SELECT *, IF(arrived_at < TIMESTAMPTZ '2024-03-08 00:00:00+00',
                 (SELECT model_version FROM registered_models WHERE is_production),
                 (SELECT max(model_version) FROM registered_models
                  WHERE is_production OR model_version = (
                      SELECT max(model_version) FROM model_versions WHERE model_stage = 'Staging'))
              ) AS model_version
    FROM readings
)
SELECT sequence_no, turbine_id, reading_ts, a.model_version, status_forecast
FROM assigned a LEFT JOIN margins m
  ON a.model_version = m.model_version AND features = [an3, an4, an5, an6, an7, an8, an9, an10]
