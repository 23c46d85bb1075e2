-- Gold with all corrections merged; an upsert appears once per row that it overwrites.
-- with: gold, newest_changes
SELECT * FROM gold ANTI JOIN newest_changes USING (turbine_id, reading_ts)
UNION ALL
SELECT c.* EXCLUDE (change_kind)
FROM newest_changes c LEFT JOIN gold USING (turbine_id, reading_ts)
WHERE change_kind = 'upsert'
