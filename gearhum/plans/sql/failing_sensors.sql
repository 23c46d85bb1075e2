-- The sensors that give no finite value in more than a quarter of a turbine's readings.
-- with: readings
SELECT turbine_id, feature, count(*) AS reading_count,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS missing_count,
       max(arrived_at) FILTER (isfinite(value)) AS last_value_at
FROM readings UNPIVOT INCLUDE NULLS (value FOR feature IN (an3, an4, an5, an6, an7, an8, an9, an10))
GROUP BY turbine_id, feature
HAVING missing_count * 4 > reading_count
