-- Rows, turbines, time span and mean values per status.
-- with: gold
SELECT status, count(*) AS row_count, count(DISTINCT turbine_id) AS turbine_count,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       avg(an3) FILTER (isfinite(an3)) AS mean_an3,
       avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM gold
GROUP BY status
