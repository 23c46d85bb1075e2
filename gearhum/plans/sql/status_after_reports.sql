-- The status table with each inspected turbine's rows replaced by its newest report.
-- with: newest_reports
SELECT * FROM newest_reports
UNION ALL
SELECT turbine_id, status, NULL FROM turbine_status ANTI JOIN newest_reports USING (turbine_id)
