-- Gold, with the further payload fields and whether the record came before the cutover.
-- with: readings
SELECT r.* EXCLUDE (sequence_no, shard, arrived_at, torque, oil_temp), s.status,
       r.torque, r.oil_temp, r.arrived_at < TIMESTAMPTZ '2024-03-08 00:00:00+00' AS is_early
FROM readings r LEFT JOIN turbine_status s ON r.turbine_id = s.turbine_id
