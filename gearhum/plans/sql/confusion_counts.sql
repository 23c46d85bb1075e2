-- True against forecast status for the production model.
-- with: outcomes
SELECT cells.*, count(margin) AS row_count
FROM (VALUES ('healthy', 'healthy'), ('healthy', 'damaged'),
             ('damaged', 'healthy'), ('damaged', 'damaged')) cells(true_status, status_forecast)
LEFT JOIN outcomes o
  ON is_production AND o.status = true_status AND o.status_forecast = cells.status_forecast
GROUP BY ALL
