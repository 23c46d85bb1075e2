-- Gold whose later records are labelled from the status table as updated at the cutover.
-- with: readings, complete_reports
WITH reported AS (
    SELECT turbine_id, status FROM complete_reports
    WHERE reported_at < TIMESTAMP '2024-03-08'
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id ORDER BY reported_at DESC, update_id DESC) = 1
), in_force AS (
    SELECT true AS is_early, turbine_id, status FROM turbine_status
    UNION ALL
    SELECT false, turbine_id, status FROM turbine_status ANTI JOIN reported USING (turbine_id)
    UNION ALL
    SELECT false, turbine_id, status FROM reported
)
SELECT r.* EXCLUDE (sequence_no, shard, arrived_at, torque, oil_temp), s.status
FROM readings r LEFT JOIN in_force s
  ON r.turbine_id = s.turbine_id
 AND s.is_early = (r.arrived_at < TIMESTAMPTZ '2024-03-08 00:00:00+00')
