-- The typed readings.
-- with: readings
SELECT * EXCLUDE (sequence_no, shard, arrived_at, torque, oil_temp) FROM readings
