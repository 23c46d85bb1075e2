-- Five columns of gold.
-- with: gold
SELECT turbine_id, reading_ts, an3, speed, status FROM gold
