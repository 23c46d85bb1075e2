-- RMS and peak per turbine, day and sensor.
-- with: silver
SELECT turbine_id, reading_ts::DATE AS reading_date, feature, count(*) AS value_count,
       sqrt(avg(value * value)) AS rms_value, max(abs(value)) AS peak_value
FROM silver UNPIVOT (value FOR feature IN (an3, an4, an5, an6, an7, an8, an9, an10))
WHERE reading_ts IS NOT NULL AND isfinite(value)
GROUP BY ALL
