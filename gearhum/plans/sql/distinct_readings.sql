-- The first reading of each turbine and time; without a time, one per record.
-- with: readings
SELECT * EXCLUDE (shard, arrived_at, torque, oil_temp)
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY turbine_id, reading_ts, IF(reading_ts IS NULL, sequence_no, 0)
    ORDER BY sequence_no) = 1
