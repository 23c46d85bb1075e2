-- The twelve columns of the learning table.
SELECT turbine_id, reading_ts AT TIME ZONE 'UTC' AS reading_ts,
       an3, an4, an5, an6, an7, an8, an9, an10, speed, status
FROM labelled_readings
