-- The inspection reports that name a turbine, a status and a time.
SELECT update_id, turbine_id, status, reported_at AT TIME ZONE 'UTC' AS reported_at
FROM status_updates
WHERE turbine_id IS NOT NULL AND status IS NOT NULL AND reported_at IS NOT NULL
