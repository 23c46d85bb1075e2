-- Turbines by their share of readings that are forecast as damaged.
-- with: reading_forecasts
SELECT *, row_number() OVER (ORDER BY damaged_share DESC, scored_count DESC, turbine_id) AS rank_no
FROM (SELECT turbine_id, count(*) AS scored_count,
             count(*) FILTER (status_forecast = 'damaged') AS damaged_count,
             damaged_count / scored_count AS damaged_share,
             EXISTS (SELECT 1 FROM turbine_status s
                     WHERE s.turbine_id = f.turbine_id AND status = 'damaged') AS listed_damaged
      FROM reading_forecasts f WHERE status_forecast IS NOT NULL GROUP BY turbine_id)
