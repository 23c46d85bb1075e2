-- Each reading with the last report at or before it.
-- with: readings, complete_reports
SELECT r.sequence_no, r.turbine_id, r.reading_ts, u.status, u.reported_at
FROM readings r ASOF LEFT JOIN (
    SELECT turbine_id::DOUBLE AS turbine_id, reported_at, arg_max(status, update_id) AS status
    FROM complete_reports GROUP BY ALL
) u ON r.turbine_id = u.turbine_id AND r.reading_ts >= u.reported_at
