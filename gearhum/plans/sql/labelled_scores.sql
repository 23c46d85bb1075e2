-- Each labelled row with the production model's margin and forecast.
-- with: labelled, margins
SELECT labelled.*, margin, (margin > 0)::DOUBLE AS prediction, status_forecast
FROM labelled LEFT JOIN margins
  ON is_production AND features = [an3, an4, an5, an6, an7, an8, an9, an10]
