-- Gold after the delete, plus the earlier rows whose key it then lacks.
-- with: gold, gold_after_delete
SELECT * FROM gold_after_delete
UNION ALL
SELECT * FROM gold ANTI JOIN gold_after_delete USING (turbine_id, reading_ts)
