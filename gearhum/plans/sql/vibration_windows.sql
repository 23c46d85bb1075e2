-- Speed and vibration level per turbine and ten minutes.
-- with: silver
WITH windows AS (
    SELECT turbine_id, time_bucket(INTERVAL 10 MINUTE, reading_ts) AS window_start,
           count(*) AS reading_count, avg(speed) FILTER (isfinite(speed)) AS mean_speed,
           flatten(list([an3, an4, an5, an6, an7, an8, an9, an10])) AS vibration
    FROM silver WHERE reading_ts IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (vibration),
       sqrt(list_avg([x * x FOR x IN vibration IF isfinite(x)])) AS rms_value,
       list_max([abs(x) FOR x IN vibration IF isfinite(x)]) AS peak_value
FROM windows
