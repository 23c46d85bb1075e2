-- Each turbine's most recent reading that isn't dated after its arrival.
-- with: readings
SELECT * EXCLUDE (sequence_no, shard, arrived_at, torque, oil_temp), sequence_no
FROM readings
WHERE reading_ts <= arrived_at AT TIME ZONE 'UTC'
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY reading_ts DESC, sequence_no DESC) = 1
