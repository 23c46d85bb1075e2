-- Per arrival date, how forecasts agree with the status last reported before each reading.
-- with: readings, complete_reports, margins
WITH reports AS (
    SELECT turbine_id::DOUBLE AS turbine_id, reported_at, arg_max(status, update_id) AS status
    FROM complete_reports GROUP BY ALL
)
SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
       count(*) AS checked_count,
       count(*) FILTER (status = 'damaged') AS damaged_count,
       avg((status_forecast = status)::INT) AS accuracy,
       avg((status_forecast = status)::INT) FILTER (status = 'damaged') AS caught_share,
       avg((status_forecast <> status)::INT) FILTER (status = 'healthy') AS false_alarm_rate
FROM readings r
ASOF JOIN reports ON r.turbine_id = reports.turbine_id AND reading_ts >= reported_at
JOIN margins ON is_production AND features = [an3, an4, an5, an6, an7, an8, an9, an10]
WHERE status IN ('healthy', 'damaged')
GROUP BY ALL
