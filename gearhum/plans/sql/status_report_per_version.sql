-- Rows, turbines and mean speed per version and status.
-- with: gold_versions
SELECT version_no, status, count(*) AS row_count, count(DISTINCT turbine_id) AS turbine_count,
       avg(speed) FILTER (isfinite(speed)) AS mean_speed
FROM gold_versions
GROUP BY ALL
