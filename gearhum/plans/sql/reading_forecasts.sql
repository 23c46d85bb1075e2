-- Each reading with the production model's forecast.
-- with: readings, margins
SELECT sequence_no, turbine_id, reading_ts, status_forecast,
       1 / (1 + exp(IF(positive_status = 'damaged', -2, 2) * margin)) AS damage_probability
FROM readings LEFT JOIN margins
  ON is_production AND features = [an3, an4, an5, an6, an7, an8, an9, an10]
