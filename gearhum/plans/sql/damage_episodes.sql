-- Stretches of five or more damage forecasts without a pause of over a minute.
-- with: reading_forecasts
WITH times AS (
    SELECT DISTINCT turbine_id, reading_ts FROM reading_forecasts
    WHERE status_forecast = 'damaged' AND reading_ts IS NOT NULL
), pauses AS (
    SELECT *,
           reading_ts - lag(reading_ts) OVER (PARTITION BY turbine_id ORDER BY reading_ts) AS pause
    FROM times
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 SECOND)
                  OVER (PARTITION BY turbine_id ORDER BY reading_ts) AS episode_no
    FROM pauses
)
SELECT turbine_id, min(reading_ts) AS episode_start, max(reading_ts) AS episode_end,
       count(*) AS damaged_count
FROM numbered
GROUP BY turbine_id, episode_no
HAVING count(*) >= 5
