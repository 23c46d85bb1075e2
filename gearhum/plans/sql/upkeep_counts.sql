-- The rows of each table after ingestion with reports, quarantine and corrections.
-- with: silver, rejected_records, rescued_fields, status_after_reports, newest_changes
WITH corrected AS (
    SELECT status, speed
    FROM silver
    LEFT JOIN status_after_reports USING (turbine_id)
    ANTI JOIN newest_changes USING (turbine_id, reading_ts)
    UNION ALL SELECT status, speed FROM newest_changes WHERE change_kind = 'upsert'
), everything(table_name, category, speed) AS (
    SELECT 'gold', status, speed FROM corrected
    UNION ALL SELECT 'bronze', NULL, NULL FROM stream_records
    UNION ALL SELECT 'silver', NULL, speed FROM silver
    UNION ALL SELECT 'quarantine', reason, NULL FROM rejected_records
    UNION ALL SELECT 'rescued', reason, NULL FROM rescued_fields
    UNION ALL SELECT 'status', status, NULL FROM status_after_reports
)
SELECT table_name, category, count(*) AS row_count,
       avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM everything
GROUP BY ALL
