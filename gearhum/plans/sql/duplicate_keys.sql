-- The turbines and times that several readings share.
-- with: readings
SELECT turbine_id, reading_ts, count(*) AS reading_count,
       count(DISTINCT sequence_no) AS record_count,
       count(DISTINCT (an3, an4, an5, an6, an7, an8, an9, an10, speed)) AS variant_count
FROM readings
WHERE reading_ts IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
