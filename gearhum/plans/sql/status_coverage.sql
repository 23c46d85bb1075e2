-- Whether each turbine's readings get exactly one proper label.
-- with: readings
WITH turbines AS (
    SELECT turbine_id, count(*) FILTER (is_reading) AS reading_count,
           count(*) FILTER (NOT is_reading) AS status_rows,
           count(DISTINCT status) AS distinct_statuses, min(status) AS status
    FROM (SELECT turbine_id, true AS is_reading, NULL AS status FROM readings
          UNION ALL
          SELECT turbine_id, false, status FROM turbine_status WHERE turbine_id IS NOT NULL)
    GROUP BY turbine_id
)
SELECT * EXCLUDE (status),
       CASE WHEN status_rows = 0 THEN 'no_status'
            WHEN reading_count = 0 THEN 'no_readings'
            WHEN distinct_statuses > 1 THEN 'conflicting'
            WHEN status_rows > 1 THEN 'repeated'
            WHEN status IN ('healthy', 'damaged') THEN 'ok'
            ELSE 'bad_status' END AS finding
FROM turbines
