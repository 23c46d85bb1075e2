-- Each reading with each status row of its turbine.
-- with: arrivals
SELECT * EXCLUDE (torque, oil_temp, is_early) FROM arrivals
