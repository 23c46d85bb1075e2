-- Gold with each inspected turbine's newest status.
-- with: gold, newest_reports
SELECT g.* REPLACE (coalesce(n.status, g.status) AS status)
FROM gold g LEFT JOIN newest_reports n ON g.turbine_id = n.turbine_id
