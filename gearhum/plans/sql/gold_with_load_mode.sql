-- Gold, marked by whether the backfill or the stream loads the row.
-- with: arrivals
SELECT * EXCLUDE (torque, oil_temp, is_early), IF(is_early, 'batch', 'stream') AS load_mode
FROM arrivals
