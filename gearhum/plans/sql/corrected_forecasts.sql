-- The corrected gold table, scored afresh.
-- with: gold_after_merge, margins
SELECT gold_after_merge.*, status_forecast
FROM gold_after_merge LEFT JOIN margins
  ON is_production AND features = [an3, an4, an5, an6, an7, an8, an9, an10]
