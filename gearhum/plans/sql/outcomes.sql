-- Each usable labelled row with each registered model's margin and forecast.
-- with: labelled, margins
SELECT model_version, is_production, features, margin, status, status_forecast,
       status = positive_status AS is_positive
FROM labelled JOIN margins ON features = [an3, an4, an5, an6, an7, an8, an9, an10]
WHERE status IN ('healthy', 'damaged')
