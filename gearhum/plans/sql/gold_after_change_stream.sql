-- Gold with each corrected reading reduced to one row, or to none.
-- with: gold, newest_changes
SELECT * FROM gold ANTI JOIN newest_changes USING (turbine_id, reading_ts)
UNION ALL
SELECT * EXCLUDE (change_kind) FROM newest_changes WHERE change_kind = 'upsert'
