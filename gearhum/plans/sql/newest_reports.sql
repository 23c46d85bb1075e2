-- Each turbine's latest inspection report.
-- with: complete_reports
SELECT turbine_id, status, reported_at
FROM complete_reports
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY reported_at DESC, update_id DESC) = 1
