-- The early rows of gold, plus all timed rows whose key is not among them.
-- with: arrivals
SELECT * EXCLUDE (torque, oil_temp, is_early)
FROM arrivals a
WHERE is_early OR reading_ts IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM arrivals e
    WHERE e.is_early AND e.turbine_id = a.turbine_id AND e.reading_ts = a.reading_ts)
